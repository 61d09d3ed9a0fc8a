"""Fast estimates from mergeable sketches. Each scans its input once and shuffles only sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.conform import CLIENT, MAPPINGS, union_tables
from coverlake.operators.latest import filter_valid_keys
from coverlake.plans.book import Book, with_enterprise_size

PERCENTILES = (1, 25, 50, 75, 95, 99)
HEAVY_HITTER_SHARE = 0.004

# Sketch sizes: a standard error of 0.6 percent for distinct counts, a rank error of about one in
# 5,000 for quantiles, and a count error below 0.1 percent of all rows for heavy hitters.
_DISTINCT_SKETCH_BITS = 15
_QUANTILE_SKETCH_SIZE = 16_384
_MAX_GROUPS_TRACKED = 4_000

_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Return a bucket key for two-stage aggregation, so no single task merges every sketch."""
    return F.spark_partition_id() % _MERGE_BUCKETS


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client counts per day, per month and overall, across all three feeds."""
    book = Book.from_folder(spark, data_dir)
    positions = filter_valid_keys(
        union_tables({source: book.conformed(source) for source in MAPPINGS})
    )
    grouping_id = F.grouping_id()
    period_kind = (
        F.when(grouping_id == 0, "day").when(grouping_id == 1, "month").otherwise("all")
    )
    return (
        positions.groupBy(F.col("snapshot_date").alias("day"), _merge_bucket())
        .agg(
            F.count("*").alias("positions"),
            F.hll_sketch_agg(CLIENT, _DISTINCT_SKETCH_BITS).alias("clients"),
        )
        .withColumn("month", F.trunc("day", "month"))
        .rollup("month", "day")
        .agg(
            period_kind.alias("period_kind"),
            F.coalesce("day", "month").alias("period_start"),
            F.sum("positions").alias("position_count"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("client_estimate"),
        )
        .drop("month", "day")
    )


def approx_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the euro amounts in each size band."""
    probabilities = F.lit([p / 100 for p in PERCENTILES])
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), probabilities
    )
    percentile = F.lit(list(PERCENTILES))[F.col("place")]
    return (
        with_enterprise_size(Book.from_folder(spark, data_dir).priced)
        .dropna(subset=["amount_eur"])
        .groupBy("enterprise_size", _merge_bucket())
        .agg(
            F.count("*").alias("amounts"),
            F.kll_sketch_agg_double("amount_eur", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("enterprise_size")
        .agg(F.sum("amounts").alias("value_count"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("place", "quantile_eur"))
        .select(
            "enterprise_size",
            percentile.alias("percent_point"),
            "value_count",
            "quantile_eur",
        )
    )


def approx_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client groups with at least roughly 0.4 percent of all rows, with estimated counts."""
    max_tracked = F.lit(_MAX_GROUPS_TRACKED)
    sketch = F.call_function("approx_top_k_accumulate", "client_group", max_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    # Set k to twice the number of groups that can reach the threshold, so none are cut off.
    top_groups = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(round(2 / HEAVY_HITTER_SHARE))
    )
    return (
        Book.from_folder(spark, data_dir)
        .positions.dropna(subset=["client_group"])
        .groupBy(_merge_bucket())
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so empty input yields no rows. A global merge would fail on it.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(top_groups), "total_rows")
        .toDF("client_group", "row_estimate", "total_rows")
        .filter(F.col("row_estimate") >= HEAVY_HITTER_SHARE * F.col("total_rows"))
    )
