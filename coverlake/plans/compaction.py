"""Incremental appends and periodic file compaction for the daily feed's bronze table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.parsing import read_date, read_integer
from coverlake.operators.batches import split_by_arrival
from coverlake.operators.conform import CLIENT
from coverlake.operators.running import nulls_lowest
from coverlake.plans.silver import RowCountMismatchError
from coverlake.sources.tables import SCHEMAS, read_table
from coverlake.sources.warehouse import Warehouse

ROWS_PER_FILE = 100_000
LOADS = 3

_DAY = "snapshot_day"
_FILES_PER_TASK = 8
_SCHEMA = {**SCHEMAS["source1_daily"], _DAY: "string"}


class DailyBronze:
    """The raw daily rows, partitioned by snapshot date (``unknown`` if it can't be parsed).

    Overwriting a partition's files isn't atomic, so the rows to compact are first copied to a
    staging table. It is truncated only after the new files are written and their row counts are
    validated. Any read, append or compaction that finds staged rows resumes the interrupted work.
    """

    TABLE = "bronze.source1_daily"
    _COPY = "bronze.source1_daily_compacting"

    def __init__(self, warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE):
        self._warehouse = warehouse
        self._target = rows_per_file
        warehouse.declare(self.TABLE, _SCHEMA, [_DAY])

    def append(self, batch: DataFrame) -> None:
        """Append a batch of raw rows unchanged."""
        self._finish_compaction()
        day = F.coalesce(
            read_date(F.col("snapshot_date")).cast("string"), F.lit("unknown")
        )
        self._warehouse.append(
            self.TABLE, batch.withColumn(_DAY, day).hint("rebalance", _DAY)
        )

    def compact(self) -> None:
        """Rewrite partitions with too many files, oversized files or overlapping client ranges."""
        self._finish_compaction()
        bronze_df = self._warehouse.read(self.TABLE)
        if counts_by_day := self._untidy_days(bronze_df):
            rows_to_compact = bronze_df.filter(F.col(_DAY).isin(*counts_by_day))
            self._warehouse.replace(
                self._COPY,
                rows_to_compact,
                lambda df: _require_row_counts(df, counts_by_day),
            )
            self._finish_compaction()

    def read(self) -> DataFrame:
        """Return all raw rows, with each row's data file path in ``stored_file``."""
        self._finish_compaction()
        return self._warehouse.read(self.TABLE).select(
            *SCHEMAS["source1_daily"], _stored_file()
        )

    def _untidy_days(self, df: DataFrame) -> dict[str, int]:
        """Return row counts of the partitions to compact. Collects at most one row per date."""
        client = nulls_lowest(CLIENT)
        row_count = F.sum("rows")
        client_range_window = Window.partitionBy(_DAY).orderBy("lowest", "highest")
        needs_compaction = (
            (F.count("*") > F.ceil(2 * row_count / self._target))
            | (F.max("rows") > 2 * self._target)
            | F.bool_or("overlaps")
        )
        return dict(
            df.select(_DAY, _stored_file(), _client().alias(CLIENT))
            .groupBy(_DAY, "stored_file")
            .agg(
                F.count("*").alias("rows"),
                F.min(client).alias("lowest"),
                F.max(client).alias("highest"),
            )
            .withColumn(
                "overlaps", F.lag("highest").over(client_range_window) > F.col("lowest")
            )
            .groupBy(_DAY)
            .agg(F.when(needs_compaction, row_count).alias("rows"))
            .dropna()
            .collect()
        )

    def _finish_compaction(self) -> None:
        """Write back staged rows in one range shuffle, splitting only dates needing several files."""
        if not self._warehouse.is_published(self._COPY):
            return
        staged_df = self._warehouse.read(self._COPY)
        if not (counts_by_day := _count_rows_by_day(staged_df)):
            return
        is_large = F.col(_DAY).isin(
            [day for day, count in counts_by_day.items() if count > 2 * self._target]
        )
        num_partitions = math.ceil(
            sum(counts_by_day.values()) / (_FILES_PER_TASK * self._target)
        )
        sorted_df = staged_df.repartitionByRange(
            num_partitions,
            _DAY,
            F.when(is_large, _client()),
            F.when(is_large, F.col("row_id")),
        ).sortWithinPartitions(_DAY, _client(), "row_id")
        self._warehouse.rewrite_partitions(self.TABLE, sorted_df, _DAY, self._target)
        _require_row_counts(
            self._warehouse.read(self.TABLE).filter(F.col(_DAY).isin(*counts_by_day)),
            counts_by_day,
        )
        self._warehouse.replace(self._COPY, staged_df.limit(0))


def _client() -> Column:
    return read_integer(F.col(CLIENT))


def _stored_file() -> Column:
    return F.col("_metadata.file_path").alias("stored_file")


def _count_rows_by_day(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(_DAY).count().collect())


def _require_row_counts(df: DataFrame, expected: dict[str, int]) -> None:
    if (actual := _count_rows_by_day(df)) != expected:
        raise RowCountMismatchError(
            f"Compaction found {actual} rows by date instead of {expected}"
        )


def compact_daily_bronze(
    spark: SparkSession, data_dir: str, num_batches: int = LOADS
) -> DataFrame:
    """Append the daily feed to bronze in several batches, compact it, and return the table."""
    table = DailyBronze(Warehouse.scratch(spark))
    for batch in split_by_arrival(
        read_table(spark, data_dir, "source1_daily"), num_batches
    ):
        table.append(batch)
    table.compact()
    return table.read()
