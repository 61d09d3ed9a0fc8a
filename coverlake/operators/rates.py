"""Convert positions to euros with a table of dated exchange rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.money import convert_at_rate
from coverlake.functions.parsing import null_if_out_of_range
from coverlake.operators.conform import GROUP_KEY
from coverlake.operators.joins import (
    broadcast_if_small,
    build_as_of_lookup,
    join_null_safe,
    join_lookup,
    materialize_lookup,
)
from coverlake.operators.latest import latest_per_key

HOME_CURRENCY = "EUR"
RATE_KEY = ("original_currency", "snapshot_date")
JUMP_FACTOR = 2


def normalize_rates(rates: DataFrame, *extra_cols: Column) -> DataFrame:
    """Align the rate table's join key names with positions and set out-of-range rates to null."""
    return rates.select(
        F.col("currency").alias("original_currency"),
        "snapshot_date",
        null_if_out_of_range(F.col("exchange_rate")).alias("exchange_rate"),
        *extra_cols,
    )


def get_daily_rates(rates: DataFrame) -> DataFrame:
    """Return the last positive rate, by ``row_id``, for each currency and date."""
    valid_rates = (
        normalize_rates(rates, F.col("row_id").try_cast("bigint").alias("listed"))
        .filter(F.col("exchange_rate") > 0)
        .dropna(subset=list(RATE_KEY))
    )
    return latest_per_key(valid_rates, RATE_KEY, ["listed", "exchange_rate"]).drop(
        "listed"
    )


def is_home_currency() -> Column:
    """Return whether a position is already in euros."""
    return F.col("original_currency").eqNullSafe(HOME_CURRENCY)


def _amount_in_eur() -> Column:
    amount = F.col("original_amount")
    return F.when(is_home_currency(), amount).otherwise(
        convert_at_rate(amount, F.col("exchange_rate"))
    )


def price(
    positions: DataFrame,
    rates: DataFrame,
    amount: str = "original_amount",
    currency: str = "original_currency",
    day: str = "snapshot_date",
) -> DataFrame:
    """Add ``exchange_rate`` and ``amount_eur`` using an exact match on currency and date.

    If no rate matches, the amount passes through unchanged whatever its currency; euro positions
    rely on this. Duplicate rates produce duplicate positions.
    """
    rate_lookup = normalize_rates(rates).toDF(currency, day, "exchange_rate")
    amount_eur = F.coalesce(
        convert_at_rate(F.col(amount), F.col("exchange_rate")), amount
    )
    return join_lookup(positions, rate_lookup, [currency, day]).withColumn(
        "amount_eur", amount_eur
    )


def price_strictly(positions: DataFrame, rates: DataFrame) -> DataFrame:
    """Like :func:`price`, but with one row per position and null for unconvertible amounts."""
    joined = join_lookup(positions, get_daily_rates(rates), RATE_KEY)
    return joined.withColumn("amount_eur", _amount_in_eur())


def price_at_latest_rate(positions: DataFrame, rates: DataFrame) -> DataFrame:
    """Like :func:`price_strictly`, but forward-fill missing rates and add the ``rate_date`` used."""
    foreign_rates = get_daily_rates(rates).filter(~is_home_currency())
    dated_rates = foreign_rates.withColumn("rate_date", F.col("snapshot_date"))
    as_of_lookup = build_as_of_lookup(
        positions, dated_rates, ["original_currency"], "snapshot_date"
    )
    return join_lookup(positions, as_of_lookup, RATE_KEY).withColumn(
        "amount_eur", _amount_in_eur()
    )


def build_rate_calendar(rates: DataFrame) -> DataFrame:
    """Forward-fill rates to one row per day between each currency's first and last rate dates.

    ``is_jump`` flags the days on which the rate more than doubles or falls by more than half.
    """
    window = Window.partitionBy("original_currency").orderBy("snapshot_date")
    day = F.col("snapshot_date")
    rate = F.col("exchange_rate")
    intervals = get_daily_rates(rates).withColumns(
        {
            "days": F.coalesce(F.datediff(F.lead(day).over(window), day), F.lit(1)),
            "previous": F.coalesce(F.lag(rate).over(window), rate),
        }
    )
    is_jump = (rate > F.col("previous") * JUMP_FACTOR) | (
        rate * JUMP_FACTOR < F.col("previous")
    )
    return intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    ).select(
        F.col("original_currency").alias("currency"),
        F.date_add(day, "age").alias("calendar_date"),
        rate,
        day.alias("rate_date"),
        ((F.col("age") == 0) & is_jump).alias("is_jump"),
    )


def apply_corrections(rates: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each currency and date, replacing all rates with that key."""
    keys = ["currency", "snapshot_date"]
    latest = latest_per_key(corrections.dropna(subset=keys), keys, ["row_id"])
    cast_cols = [F.col(name).cast(data_type) for name, data_type in rates.dtypes]
    return join_null_safe(rates, latest, keys, "left_anti").unionByName(
        latest.select(cast_cols)
    )


def find_affected_groups(positions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return a materialized lookup of groups with a position on a corrected currency and date."""
    corrected_keys = broadcast_if_small(normalize_rates(corrections))
    affected_positions = positions.join(corrected_keys, list(RATE_KEY), "left_semi")
    return materialize_lookup(affected_positions.select(*GROUP_KEY).distinct())
