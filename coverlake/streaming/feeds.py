"""Read landing folders as streams, and replay stored feeds through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from coverlake.operators.batches import split_by_arrival
from coverlake.sources.tables import SCHEMAS, as_ddl, read_table
from coverlake.sources.warehouse import Warehouse
from coverlake.streaming.sinks import drain

DAILY_FEED = "source1_daily"
CHANGE_FEED = "flag_changes"
NUM_DELIVERIES = 2


def read_feed_stream(
    spark: SparkSession, folder: str, feed: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream with the feed's declared schema.

    If ``batch_bytes`` is set, a backlog is processed in batches of that size, oldest files first.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(as_ddl(SCHEMAS[feed]))
        .options(**options)
        .parquet(folder)
    )


def land_delivery(warehouse: Warehouse, feed: str, delivery: DataFrame) -> DataFrame:
    """Append a delivery to the feed's landing folder and return a stream that reads that folder."""
    folder = warehouse.folder(f"landing/{feed}")
    delivery.write.parquet(folder, mode="append")
    return read_feed_stream(warehouse.spark, folder, feed)


def replay_daily_feed(
    warehouse: Warehouse,
    data_dir: str,
    job: Callable[[Warehouse, DataFrame], DataStreamWriter],
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Backfill a streaming job from the stored daily feed.

    The feed is replayed in arrival order. The job stops after each delivery and restarts from
    its checkpoint for the next, as it would when run on a schedule.
    """
    for delivery in split_by_arrival(
        read_table(warehouse.spark, data_dir, DAILY_FEED), deliveries
    ):
        drain(job(warehouse, land_delivery(warehouse, DAILY_FEED, delivery)))
