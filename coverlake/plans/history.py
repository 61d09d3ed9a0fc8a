"""Client and group history across daily snapshots.

Rows are reduced to one per key and day before any window is applied, so window size is bounded
by the number of dates rather than the number of rows per client or group.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coverlake.functions.money import (
    sum_exact_values,
    to_double,
    to_exact,
    exact_sum,
    subtract_exact,
    total,
)
from coverlake.operators.allocation import CAP_EUR, secured_claim
from coverlake.operators.conform import CLIENT, CLIENT_DAY_KEY, GROUP_KEY, GROUP_DAY_KEY
from coverlake.operators.flags import SECURED
from coverlake.operators.joins import join_null_safe, join_lookup
from coverlake.operators.latest import (
    ARRIVAL_ORDER,
    filter_valid_keys,
    deduplicate_positions,
)
from coverlake.operators.rates import (
    RATE_KEY,
    get_daily_rates,
    price_at_latest_rate,
    price_strictly,
)
from coverlake.operators.running import all_rows
from coverlake.plans.book import Book, with_enterprise_size
from coverlake.sources.scratch import materialize
from coverlake.sources.warehouse import Warehouse

HISTORY_TABLE = "silver.client_history"
TRACKED_ATTRIBUTES = ("client_group", "country", "enterprise_size")
MOVING_AVERAGE_DAYS = 7


def _client_window() -> WindowSpec:
    return Window.partitionBy(CLIENT).orderBy("snapshot_date")


def build_scd2_history(positions_df: DataFrame) -> DataFrame:
    """Collapse a client's consecutive snapshots with the same group, country and size into SCD2 rows.

    A version is valid from its first day (inclusive) to the first day of the next (exclusive).
    """
    window = _client_window()
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    next_start = F.coalesce(F.lead("day_no").over(window), F.col("days") + 1)
    return (
        with_enterprise_size(positions_df)
        .withColumns(
            {
                "starts_version": ~F.lag(attributes)
                .over(window)
                .eqNullSafe(attributes),
                "day_no": F.row_number().over(window),
                "days": F.count("*").over(all_rows(window)),
            }
        )
        .filter("starts_version")
        .select(
            CLIENT,
            F.row_number().over(window).alias("version_no"),
            *TRACKED_ATTRIBUTES,
            F.col("snapshot_date").alias("valid_from"),
            F.lead("snapshot_date").over(window).alias("valid_to"),
            (next_start - F.col("day_no")).alias("snapshot_count"),
        )
    )


def client_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD2 history of each client's group, country and size, and return the table."""
    history_df = build_scd2_history(Book.from_folder(spark, data_dir).standing)
    return Warehouse.scratch(spark).replace(HISTORY_TABLE, history_df)


def _snapshot_calendar(daily_df: DataFrame) -> DataFrame:
    """Return snapshot dates with previous and next dates. Four-digit years limit this to 3.7M rows."""
    window = Window.orderBy("snapshot_date")
    adjacent_dates = {
        "previous_date": F.lag("snapshot_date").over(window),
        "next_date": F.lead("snapshot_date").over(window),
    }
    return materialize(
        filter_valid_keys(daily_df)
        .select("snapshot_date")
        .distinct()
        .withColumns(adjacent_dates)
    )


def _change_record(
    date_col: str, previous_date_col: str, change_kind: Column, old: Column, new: Column
) -> Column:
    return F.struct(
        F.col(date_col).alias("snapshot_date"),
        F.col(CLIENT),
        F.col(previous_date_col).alias("previous_date"),
        change_kind.alias("change_kind"),
        old.cast("double").alias("old_amount"),
        new.cast("double").alias("new_amount"),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients added, removed or changed between consecutive snapshots.

    Uses ``lag`` over the deduplicated positions to detect additions and changes, and ``lead`` to
    detect removals, which avoids a self-join.
    """
    book = Book.from_folder(spark, data_dir)
    window = _client_window()
    amount = F.col("original_amount")
    state = F.struct("client_group", "original_currency", amount)
    positions_df = join_lookup(
        book.standing, _snapshot_calendar(book.daily), ["snapshot_date"]
    )
    windowed_df = positions_df.withColumns(
        {
            "seen_before": F.lag("snapshot_date").over(window),
            "seen_next": F.lead("snapshot_date").over(window),
            "old_state": F.lag(state).over(window),
        }
    )

    in_previous_snapshot = F.col("seen_before").eqNullSafe(F.col("previous_date"))
    in_next_snapshot = F.col("seen_next").eqNullSafe(F.col("next_date"))
    change_kind = F.when(~in_previous_snapshot, "added").when(
        F.col("old_state") != state, "changed"
    )
    old_amount = F.when(in_previous_snapshot, F.col("old_state.original_amount"))
    changes = F.array(
        _change_record(
            "snapshot_date", "previous_date", change_kind, old_amount, amount
        ),
        _change_record(
            "next_date",
            "snapshot_date",
            F.when(~in_next_snapshot, "removed"),
            amount,
            F.lit(None),
        ),
    )
    return windowed_df.select(F.inline(changes)).dropna(subset=["change_kind"])


def positions_as_known_at(
    spark: SparkSession, data_dir: str, as_of: str = "2024-03-20 00:00:00"
) -> DataFrame:
    """Return each daily position as known strictly before ``as_of``, alongside its latest version."""
    version = F.struct(*ARRIVAL_ORDER, "original_amount")
    was_known = F.col("received_at") < F.lit(as_of).cast("timestamp_ntz")
    known_amount = F.col("known.original_amount")
    final_amount = F.col("final.original_amount")
    return (
        filter_valid_keys(Book.from_folder(spark, data_dir).daily)
        .groupBy(*CLIENT_DAY_KEY)
        .agg(
            F.max(F.when(was_known, version)).alias("known"),
            F.max(version).alias("final"),
        )
        .filter(F.col("known").isNotNull())
        .select(
            *CLIENT_DAY_KEY,
            F.col("known.row_id").alias("known_row_id"),
            known_amount.alias("known_amount"),
            F.col("final.row_id").alias("final_row_id"),
            final_amount.alias("final_amount"),
            (~known_amount.eqNullSafe(final_amount)).alias("amount_revised"),
        )
    )


def flag_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily position's secured status as of its snapshot date."""
    book = Book.from_folder(spark, data_dir)
    flagged_df = book.flags.attach_as_of(book.daily, book.table("flag_changes"))
    return flagged_df.select("row_id", *CLIENT_DAY_KEY, "change_id", SECURED)


def group_exposure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's daily EUR exposure with its previous value and seven-day moving average."""
    book = Book.from_folder(spark, data_dir)
    window = Window.partitionBy(*GROUP_KEY).orderBy("day_no")
    rolling_window = window.rangeBetween(1 - MOVING_AVERAGE_DAYS, Window.currentRow)
    rolling_total = to_double(sum_exact_values("exposure", rolling_window))
    return (
        price_strictly(book.standing, book.rates)
        .groupBy(*GROUP_DAY_KEY)
        .agg(
            F.count("*").alias("client_count"),
            F.count_if(F.col("amount_eur").isNull()).alias("unpriced_count"),
            exact_sum("amount_eur").alias("exposure"),
        )
        .withColumns(
            {"total_eur": to_double("exposure"), "day_no": F.unix_date("snapshot_date")}
        )
        .withColumns(
            {
                "previous_eur": F.lag("total_eur").over(window),
                "week_average_eur": F.try_divide(
                    rolling_total, F.count("total_eur").over(rolling_window)
                ),
            }
        )
        .drop("exposure", "day_no")
    )


def cap_breach_spells(
    spark: SparkSession, data_dir: str, cap: float = CAP_EUR
) -> DataFrame:
    """Return periods of consecutive snapshots in which a group's secured exposure exceeds the cap.

    A period ends on the feed's next snapshot in which the group is within the cap or absent, and
    ``ended_on`` is null while it is ongoing. Amounts are converted at the latest available rate, so
    missing weekend rates don't end a period.
    """
    book = Book.from_folder(spark, data_dir)
    breaches_df = (
        book.flags.attach_agreed(
            deduplicate_positions(price_at_latest_rate(book.daily, book.rates))
        )
        .groupBy(*GROUP_DAY_KEY)
        .agg(
            to_double(subtract_exact(exact_sum(secured_claim()), to_exact(cap))).alias(
                "excess"
            )
        )
        .filter(F.col("excess") > 0)
    )
    desc_window = Window.partitionBy(*GROUP_KEY).orderBy(F.desc("snapshot_date"))
    breach_continues = (
        F.lag("snapshot_date").over(desc_window).eqNullSafe(F.col("next_date"))
    )
    return (
        join_lookup(breaches_df, _snapshot_calendar(book.daily), ["snapshot_date"])
        .withColumn("relief", F.when(~breach_continues, F.col("next_date")))
        .withColumn("ended_on", F.min("relief").over(desc_window))
        .groupBy(*GROUP_KEY, "ended_on")
        .agg(
            F.min("snapshot_date").alias("started_on"),
            F.count("*").alias("snapshot_count"),
            F.max("excess").alias("peak_excess_eur"),
        )
        .select(
            *GROUP_KEY, "started_on", "ended_on", "snapshot_count", "peak_excess_eur"
        )
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily distribution drift in currency, country, size and amount against the whole feed.

    ``drift`` is the fraction of the day's rows that must change to match the overall distribution.
    It detects batches that are incomplete or in the wrong unit even when each row looks valid.
    """
    amount_digits = (
        F.length(F.floor(F.abs("original_amount")))
        .cast("string")
        .alias("amount_digits")
    )
    counts_df = materialize(
        with_enterprise_size(Book.from_folder(spark, data_dir).daily)
        .select(
            "snapshot_date",
            "original_currency",
            "country",
            "enterprise_size",
            amount_digits,
        )
        .dropna(subset=["snapshot_date"])
        .unpivot("snapshot_date", None, "attribute", "value")
        .groupBy("snapshot_date", "attribute", "value")
        .count()
    )
    marginal_keys = {
        "position_count": ["attribute", "snapshot_date"],
        "with_value": ["attribute", "value"],
        "overall": ["attribute"],
    }
    joined_df = counts_df
    for name, keys in marginal_keys.items():
        marginal_df = counts_df.groupBy(keys).agg(F.sum("count").alias(name))
        joined_df = join_null_safe(joined_df, marginal_df, keys, "left")
    share_diff = F.col("count") / F.col("position_count") - F.col("with_value") / F.col(
        "overall"
    )
    return joined_df.groupBy("snapshot_date", "attribute", "position_count").agg(
        F.sum(F.greatest(share_diff, F.lit(0.0))).alias("drift")
    )


def fx_effect_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day's change in EUR exposure into a rate effect and an amount effect.

    A client is included if its currency is the same as on its previous day and both days have a rate.
    """
    book = Book.from_folder(spark, data_dir)
    holding = F.struct("original_currency", "original_amount", "exchange_rate")
    amount = F.col("original_amount")
    rate = F.col("exchange_rate")
    old_amount = F.col("old.original_amount")
    old_rate = F.col("old.exchange_rate")
    opening = old_amount * old_rate
    closing = amount * rate
    return (
        join_lookup(book.standing, get_daily_rates(book.rates), RATE_KEY)
        .withColumn("old", F.lag(holding).over(_client_window()))
        .filter(F.col("old.original_currency") == F.col("original_currency"))
        .filter(opening.isNotNull() & closing.isNotNull())
        .groupBy("snapshot_date", "original_currency")
        .agg(
            F.count("*").alias("pair_count"),
            total(opening).alias("opening_eur"),
            total(old_amount * (rate - old_rate)).alias("rate_effect_eur"),
            total((amount - old_amount) * rate).alias("amount_effect_eur"),
            total(closing).alias("closing_eur"),
        )
    )


def size_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by size band transition between their first and last snapshots."""
    day = F.unix_date("snapshot_date")
    client_count = F.col("client_count")
    return (
        with_enterprise_size(filter_valid_keys(Book.from_folder(spark, data_dir).daily))
        .groupBy(CLIENT)
        .agg(
            F.max_by("enterprise_size", F.struct(-day, *ARRIVAL_ORDER)).alias(
                "from_size"
            ),
            F.max_by("enterprise_size", F.struct(day, *ARRIVAL_ORDER)).alias("to_size"),
            (F.min(day) < F.max(day)).alias("seen_again"),
        )
        .filter("seen_again")
        .groupBy("from_size", "to_size")
        .agg(F.count("*").alias("client_count"))
        .withColumn(
            "from_share",
            client_count / F.sum(client_count).over(Window.partitionBy("from_size")),
        )
    )
