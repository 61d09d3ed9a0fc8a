"""Cap utilisation reports and what-if analyses for alternative rules, flags and rates.

These reports need no finer grain than client totals. They aggregate before allocating and never
build the silver rows themselves.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.money import (
    sum_exact_values,
    to_double,
    to_exact,
    exact_sum,
    exceeds,
    subtract_exact,
    zero_if_null,
    percent_of,
    add_exact,
)
from coverlake.operators.allocation import CAP_EUR, client_secured_amount, secured_claim
from coverlake.operators.conform import CLIENT, GROUP_KEY, union_tables
from coverlake.operators.flags import SECURED
from coverlake.operators.joins import join_null_safe
from coverlake.operators.rates import apply_corrections, find_affected_groups, price
from coverlake.operators.sharing import share_equally, share_pro_rata
from coverlake.plans.book import Book
from coverlake.sources.scratch import materialize

# Stress scenarios: caps in euros, and percentage shocks applied to all exchange rates.
SCENARIO_CAPS = (100_000, 250_000, 500_000, 1_000_000)
SCENARIO_SHOCKS = (-20, 0, 20)
# Tolerance in euros: cover that changes by no more than this counts as unchanged.
MIN_COVER_CHANGE = 0.001


def compute_client_cover(book: Book) -> DataFrame:
    """Compute the exact ``exposure``, secured ``claim`` and ``cover`` per group and client."""
    client_totals = book.enriched.groupBy(*GROUP_KEY, CLIENT).agg(
        zero_if_null(exact_sum("amount_eur")).alias("exposure"),
        exact_sum(secured_claim()).alias("claim"),
    )
    return book.ledger(client_totals, "claim").withColumn(
        "cover", client_secured_amount("claim")
    )


def group_cap_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total and remaining cap at each secured client's allocation step."""
    book = Book.from_folder(spark, data_dir)
    return book.ledger(book.claims(F.count("*").alias("row_count")), "claim").select(
        *GROUP_KEY,
        CLIENT,
        "row_count",
        to_double("claim").alias("client_eur"),
        to_double("claim_through").alias("running_eur"),
        to_double(subtract_exact(to_exact(CAP_EUR), "claim_through")).alias(
            "remaining_eur"
        ),
        to_double(subtract_exact(to_exact(CAP_EUR), "claim_before")).alias(
            "previous_remaining_eur"
        ),
    )


def group_cap_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's total exposure, eligible exposure and cap utilisation."""
    eligible = zero_if_null(sum_exact_values("claim"))
    secured = to_double(sum_exact_values("cover"))
    return (
        compute_client_cover(Book.from_folder(spark, data_dir))
        .groupBy(*GROUP_KEY)
        .agg(
            F.count(CLIENT).alias("client_count"),
            to_double(sum_exact_values("exposure")).alias("total_eur"),
            to_double(eligible).alias("eligible_eur"),
            secured.alias("secured_total"),
            (secured / CAP_EUR).alias("utilisation"),
            exceeds(eligible, to_exact(CAP_EUR)).alias("over_cap"),
        )
    )


def top_uncovered_groups(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the top groups by uncovered exposure, each with its largest contributing client."""
    uncovered = F.col("uncovered")
    group_uncovered = sum_exact_values("uncovered")
    # Break ties between doubles by decimal value, then by lowest client number (via bitwise NOT).
    client_sort_key = F.struct(
        to_double(uncovered).alias("eur"),
        uncovered.fixed,
        F.bitwise_not(CLIENT),
        CLIENT,
    )
    sort_order = [F.desc("uncovered_eur"), F.desc("in_decimals"), *GROUP_KEY]
    return (
        compute_client_cover(Book.from_folder(spark, data_dir))
        .withColumn("uncovered", subtract_exact("exposure", "cover"))
        .dropna(subset=list(GROUP_KEY))
        .groupBy(*GROUP_KEY)
        .agg(
            to_double(group_uncovered).alias("uncovered_eur"),
            group_uncovered.fixed.alias("in_decimals"),
            F.max(F.when(F.col(CLIENT).isNotNull(), client_sort_key)).alias("largest"),
        )
        .orderBy(sort_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(sort_order)).alias("rank_no"),
            *GROUP_KEY,
            "uncovered_eur",
            F.col("largest")[CLIENT].alias("top_client"),
            F.col("largest.eur").alias("top_client_eur"),
        )
    )


def _positive_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Book.from_folder(spark, data_dir).claims().filter(exceeds("claim", to_exact(0)))
    )


def allocate_pro_rata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each group's cap to its secured clients in proportion to their claims."""
    return share_pro_rata(_positive_claims(spark, data_dir))


def allocate_equal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each group's cap equally among its secured clients, up to each client's claim."""
    return share_equally(_positive_claims(spark, data_dir))


def reallocate_after_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients whose cover is affected by their own or other clients' indicator changes.

    The before and after allocations are two running totals over the same sorted clients.
    """
    book = Book.from_folder(spark, data_dir)
    amount = F.col("amount_eur")
    client_totals = (
        book.flags.attach_before_and_after(book.priced, book.table("flag_changes"))
        .filter(F.col("was_secured") | F.col("is_secured"))
        .groupBy(*GROUP_KEY, CLIENT, "has_change")
        .agg(
            exact_sum(F.when(F.col("was_secured"), amount)).alias("old_claim"),
            exact_sum(F.when(F.col("is_secured"), amount)).alias("new_claim"),
        )
    )
    cover_columns = {
        "before": client_secured_amount("old_claim"),
        "after": client_secured_amount("new_claim"),
    }
    return (
        book.ledger(client_totals, "old_claim", "new_claim")
        .withColumns(cover_columns)
        .filter(F.abs(to_double(subtract_exact("after", "before"))) > MIN_COVER_CHANGE)
        .select(
            *GROUP_KEY,
            CLIENT,
            *(to_double(column).alias(f"secured_{column}") for column in cover_columns),
            "has_change",
        )
    )


def rate_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the impact of rate corrections on each group's exposure and cover before restating.

    Groups where neither changes are excluded.
    """
    book = Book.from_folder(spark, data_dir)
    corrections = book.table("rate_corrections")
    affected_groups = find_affected_groups(book.positions, corrections)
    positions = join_null_safe(book.positions, affected_groups, GROUP_KEY, "left_semi")
    rates = {"old": book.rates, "new": apply_corrections(book.rates, corrections)}
    priced = union_tables(
        {name: price(positions, table) for name, table in rates.items()}, "rates"
    )
    amount = F.col("amount_eur")
    is_new = F.col("rates") == "new"
    client_totals = materialize(
        book.flags.attach(priced)
        .groupBy(*GROUP_KEY, CLIENT)
        .agg(
            zero_if_null(exact_sum(F.when(is_new, amount).otherwise(-amount))).alias(
                "change"
            ),
            exact_sum(F.when(~is_new, secured_claim())).alias("old_claim"),
            exact_sum(F.when(is_new, secured_claim())).alias("new_claim"),
        )
    )
    cover_columns = {
        "before": client_secured_amount("old_claim"),
        "after": client_secured_amount("new_claim"),
    }
    return (
        book.ledger(client_totals, "old_claim", "new_claim")
        .withColumns(cover_columns)
        .groupBy(*GROUP_KEY)
        .agg(
            to_double(sum_exact_values("change")).alias("exposure_change_eur"),
            to_double(sum_exact_values(subtract_exact("after", "before"))).alias(
                "secured_change_eur"
            ),
        )
        .filter("exposure_change_eur <> 0 OR secured_change_eur <> 0")
    )


def cap_and_rate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cover for each combination of cap and exchange rate shock in one pass."""
    amount = F.col("amount_eur")
    is_converted = F.col("exchange_rate").isNotNull()
    group_totals = (
        Book.from_folder(spark, data_dir)
        .enriched.filter(SECURED)
        .groupBy(*GROUP_KEY)
        .agg(
            zero_if_null(exact_sum(amount)).alias("claim"),
            zero_if_null(exact_sum(F.when(is_converted, amount))).alias("converted"),
        )
        .drop(*GROUP_KEY)
    )
    # A placeholder group with a zero claim guarantees a row per scenario, even for empty input.
    placeholder_group = spark.range(1).select(to_exact(0), to_exact(0))
    covered = F.when(F.col("is_capped"), F.col("cap")).when(
        F.col("is_positive"), F.col("claim")
    )
    excess = F.when(F.col("is_capped"), subtract_exact("claim", "cap"))
    return (
        group_totals.union(placeholder_group)
        .withColumn("shock_percent", F.explode(F.lit(list(SCENARIO_SHOCKS))))
        .withColumn("change", percent_of("converted", F.col("shock_percent")))
        .withColumn("claim", add_exact("claim", "change"))
        .withColumn("cap_eur", F.explode(F.lit(list(SCENARIO_CAPS))))
        .withColumns(
            {"cap": to_exact("cap_eur"), "is_positive": exceeds("claim", to_exact(0))}
        )
        .withColumn("is_capped", exceeds("claim", "cap"))
        .groupBy("cap_eur", "shock_percent")
        .agg(
            F.count_if("is_capped").alias("capped_groups"),
            to_double(zero_if_null(sum_exact_values(covered))).alias("covered_eur"),
            to_double(zero_if_null(sum_exact_values(excess))).alias("excess_eur"),
        )
    )
