"""Streaming jobs for bronze ingestion, deduplication and enrichment."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverlake.functions.parsing import read_date
from coverlake.operators.batches import split_into_batches, collect_distinct_days
from coverlake.operators.conform import SOURCE1_MAPPING, conform
from coverlake.operators.joins import broadcast_if_small, join_null_safe
from coverlake.plans.book import Book
from coverlake.sources.layouts import LINE_OPTIONS, SOURCE1_CSV, parse_records
from coverlake.sources.lines import restore_files, with_archived_names, with_file_names
from coverlake.sources.scratch import materialize
from coverlake.sources.tables import SCHEMAS, SOURCE1_STRING_COLUMNS, read_table
from coverlake.sources.warehouse import Warehouse
from coverlake.streaming.feeds import NUM_DELIVERIES, replay_daily_feed
from coverlake.streaming.sinks import (
    BATCH_ID,
    BatchPartitionedTable,
    append_to_table,
    drain,
    write_foreach_batch,
)

LANDED_TABLE = "bronze.source1_landed"
DEDUPLICATED_TABLE = "live.first_copies"
ENRICHED_TABLE = "live.enriched_positions"


def ingest_files(
    warehouse: Warehouse,
    folder: str,
    add_file_names: Callable[[DataFrame], DataFrame] = with_file_names,
) -> DataStreamWriter:
    """Append each source1 CSV file in a landing folder to the bronze table exactly once."""
    lines = warehouse.spark.readStream.options(**LINE_OPTIONS).text(folder)
    return append_to_table(
        add_file_names(parse_records(lines, SOURCE1_CSV)), warehouse, LANDED_TABLE
    )


def _snapshot_day() -> Column:
    """Parse the snapshot date of a raw row, defaulting to 1970-01-01 if missing or invalid."""
    return F.coalesce(
        read_date(F.col("snapshot_date")), F.date_from_unix_date(F.lit(0))
    )


def deduplicated_log(warehouse: Warehouse) -> BatchPartitionedTable:
    """Return the table of deduplicated daily rows."""
    return BatchPartitionedTable(
        warehouse, DEDUPLICATED_TABLE, SCHEMAS["source1"], dated_by=_snapshot_day()
    )


def pass_first_copies(
    passed: BatchPartitionedTable, batch: DataFrame, batch_id: int
) -> None:
    """Deduplicate rows within the batch and against prior batches, then write them to ``passed``.

    Prior rows are prefiltered by the batch's row hashes before the string columns are compared.
    """
    deduped = materialize(
        batch.groupBy(*SOURCE1_STRING_COLUMNS).agg(F.min("row_id").alias("row_id"))
    )
    row_hash = F.xxhash64(*SOURCE1_STRING_COLUMNS).alias("digest")
    prior_rows = passed.read_days(
        collect_distinct_days(deduped, _snapshot_day())
    ).filter(F.col(BATCH_ID) < batch_id)
    batch_hashes = broadcast_if_small(deduped.select(row_hash))
    hash_matches = prior_rows.select(*SOURCE1_STRING_COLUMNS, row_hash).join(
        batch_hashes, "digest", "left_semi"
    )
    passed.write(
        join_null_safe(
            deduped, hash_matches.hint("merge"), SOURCE1_STRING_COLUMNS, "left_anti"
        ),
        batch_id,
    )


def drop_resent_rows(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Deduplicate the daily feed, regardless of how late the duplicates arrive.

    Doing this with streaming state would require retaining the entire feed. Duplicates share a
    snapshot date, so each batch is instead compared with the stored rows for its own dates.
    """
    handler = partial(pass_first_copies, deduplicated_log(warehouse))
    return write_foreach_batch(feed, warehouse, DEDUPLICATED_TABLE, handler)


def enrich_arrivals(
    warehouse: Warehouse, feed: DataFrame, lookups: Book
) -> DataStreamWriter:
    """Append every daily row as a typed position, enriched with its euro amount, flag and size."""
    positions = conform(feed, SOURCE1_MAPPING, ["row_id"])
    return append_to_table(
        lookups.enrich(positions).drop("exchange_rate"), warehouse, ENRICHED_TABLE
    )


def stream_bronze_files(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Replay the archived files in several deliveries and return the resulting bronze table."""
    warehouse = Warehouse.scratch(spark)
    folder = warehouse.folder("landing/source1")
    lines = read_table(spark, data_dir, "source1_lines")
    for delivery in split_into_batches(lines, F.hash("file_name"), deliveries):
        restore_files(delivery, folder)
        drain(
            ingest_files(
                warehouse, folder, partial(with_archived_names, lines=delivery)
            )
        )
    return warehouse.read(LANDED_TABLE)


def stream_drop_resent_rows(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the daily feed and return its deduplicated rows."""
    warehouse = Warehouse.scratch(spark)
    replay_daily_feed(warehouse, data_dir, drop_resent_rows, deliveries)
    return deduplicated_log(warehouse).read()


def stream_enrich_positions(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the daily feed against the stored lookup tables and return the enriched positions."""
    warehouse = Warehouse.scratch(spark)
    job = partial(enrich_arrivals, lookups=Book.from_folder(spark, data_dir))
    replay_daily_feed(warehouse, data_dir, job, deliveries)
    return warehouse.read(ENRICHED_TABLE)
