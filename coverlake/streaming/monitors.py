"""Streaming metrics for the daily feed.

Neither aggregation has a watermark, because late rows must not be dropped. Their state is
one row per date and currency, or per hour, and doesn't grow with the number of positions. Start
them with few shuffle partitions, as Spark commits one state file per partition in every batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverlake.functions.dates import has_date_shape
from coverlake.functions.money import total
from coverlake.operators.conform import SOURCE1_MAPPING, conform
from coverlake.plans.quality import DEADLINE_DAYS
from coverlake.sources.warehouse import Warehouse
from coverlake.streaming.feeds import NUM_DELIVERIES, replay_daily_feed
from coverlake.streaming.sinks import overwrite_table

TOTALS_TABLE = "live.snapshot_totals"
QUALITY_TABLE = "live.hourly_quality"


def track_snapshot_totals(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Count and sum positions per date and currency, split into on-time and late arrivals."""
    amount = F.col("original_amount")
    is_late = (
        F.datediff(F.col("received_at").cast("date"), "snapshot_date") > DEADLINE_DAYS
    )
    totals = (
        conform(feed, SOURCE1_MAPPING, ["received_at"])
        .dropna(subset=["snapshot_date"])
        .groupBy("snapshot_date", "original_currency")
        .agg(
            F.count_if(~is_late).alias("on_time_rows"),
            total(F.when(~is_late, amount)).alias("on_time_total"),
            F.count_if(is_late).alias("late_rows"),
            total(F.when(is_late, amount)).alias("late_total"),
        )
    )
    return overwrite_table(totals, warehouse, TOTALS_TABLE)


def track_quality(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Count malformed dates and missing values in hourly tumbling windows of arrival time."""
    hourly_metrics = (
        conform(feed, SOURCE1_MAPPING, ["received_at", "client_since"])
        .groupBy(F.window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~has_date_shape(F.col("client_since"))).alias("malformed_since"),
            F.count_if(F.isnull("client_number")).alias("missing_number"),
            F.count_if(F.isnull("original_amount")).alias("missing_amount"),
            F.count_if(F.isnull("snapshot_date")).alias("missing_date"),
        )
    )
    return overwrite_table(hourly_metrics, warehouse, QUALITY_TABLE)


def stream_snapshot_totals(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the daily feed and return its on-time and late totals per date and currency."""
    warehouse = Warehouse.scratch(spark)
    replay_daily_feed(warehouse, data_dir, track_snapshot_totals, deliveries)
    return warehouse.read(TOTALS_TABLE)


def stream_quality_windows(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the daily feed and return its hourly data quality metrics."""
    warehouse = Warehouse.scratch(spark)
    replay_daily_feed(warehouse, data_dir, track_quality, deliveries)
    return warehouse.read(QUALITY_TABLE)
