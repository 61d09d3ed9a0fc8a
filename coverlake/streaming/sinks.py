"""Streaming sinks that write to the warehouse with exactly-once semantics.

Jobs return an unstarted writer so that the caller can choose the trigger. Each job stores its
checkpoint in the warehouse, under the name of its target table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverlake.operators.batches import epoch_day
from coverlake.sources.scratch import scratch_scope
from coverlake.sources.tables import Schema
from coverlake.sources.warehouse import Warehouse

BATCH_ID = "batch_id"

_DAY = "day"

BatchHandler = Callable[[DataFrame, int], None]


def _checkpointed_writer(
    df: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", warehouse.folder(f"checkpoints/{table}")
    )


def append_to_table(
    df: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Append a stream to a table. Spark's file sink exposes only committed batches to readers."""
    warehouse.declare(table, dict(df.dtypes))
    writer = _checkpointed_writer(df, warehouse, table)
    return writer.format("parquet").option("path", warehouse.location(table))


def overwrite_table(
    aggregates: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Overwrite a table on each batch with the complete result of a low-cardinality aggregation."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace(table, batch)

    warehouse.declare(table, dict(aggregates.dtypes))
    return (
        _checkpointed_writer(aggregates, warehouse, table)
        .outputMode("complete")
        .foreachBatch(write_batch)
    )


def write_foreach_batch(
    df: DataFrame, warehouse: Warehouse, table: str, handler: BatchHandler
) -> DataStreamWriter:
    """Call ``handler`` with each batch and its ID. The last batch may be retried after a restart."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch, batch_id)

    return (
        _checkpointed_writer(df, warehouse, table)
        .outputMode("update")
        .foreachBatch(handle_with_cleanup)
    )


class BatchPartitionedTable:
    """A table partitioned by batch ID, so a retried batch idempotently overwrites its own output.

    If ``dated_by`` (a date or timestamp column) is given, it is also partitioned by day. Partition
    pruning then keeps the cost of reading specific days independent of the table's total history.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        schema: Schema,
        dated_by: Column | None = None,
    ):
        self._warehouse = warehouse
        self._table = table
        self._schema = schema
        self._day = F.lit(0) if dated_by is None else epoch_day(dated_by)
        partition_schema = {_DAY: "bigint", BATCH_ID: "bigint"}
        warehouse.declare(table, {**schema, **partition_schema}, list(partition_schema))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its partitions."""
        partition_columns = {_DAY: self._day, BATCH_ID: F.lit(batch_id)}
        rebalanced = df.withColumns(partition_columns).hint("rebalance", _DAY)
        self._warehouse.replace_partitions(self._table, rebalanced)

    def read(self) -> DataFrame:
        """Read all rows, without the partition columns."""
        return self._warehouse.read(self._table).select(*self._schema)

    def read_days(self, days: Sequence[int]) -> DataFrame:
        """Read the rows for the given epoch days, including their ``batch_id``."""
        return (
            self._warehouse.read(self._table)
            .filter(F.col(_DAY).isin(list(days)))
            .drop(_DAY)
        )


def drain(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available files are processed."""
    writer.trigger(availableNow=True).start().awaitTermination()
