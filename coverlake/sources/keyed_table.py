"""A warehouse table that supports merging batches of changes by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import broadcast_if_small, join_null_safe
from coverlake.operators.latest import latest_per_key
from coverlake.sources.tables import Schema
from coverlake.sources.warehouse import Warehouse

# Compact the recent table into the base once it reaches this fraction of the base's size.
COMPACTION_RATIO = 0.5

Resolver = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read view in which a small ``recent`` table overrides a large ``base`` by key.

    Changes are spread across all keys, so partitioning can't prevent a full rewrite. Instead, a
    merge writes only the keys changed since the last compaction. Pass materialized batches: their
    size is known, so small ones can be broadcast to avoid shuffling the base.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, schema: Schema, keys: Sequence[str]
    ):
        self._warehouse = warehouse
        self._table = table
        self._schema = schema
        self._keys = keys
        self._base = f"{table}_base"
        self._recent = f"{table}_recent"
        warehouse.declare(self._base, schema)
        warehouse.declare(self._recent, schema)
        base_table = warehouse.catalog_name(self._base)
        recent_table = warehouse.catalog_name(self._recent)
        join_condition = " AND ".join(f"base.{key} <=> recent.{key}" for key in keys)
        warehouse.create_view(
            table,
            f"SELECT * FROM {base_table} AS base ANTI JOIN {recent_table} AS recent ON {join_condition} "
            f"UNION ALL SELECT * FROM {recent_table}",
        )

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._overlay(*map(self._warehouse.read, (self._base, self._recent)))

    def read_for(
        self,
        batch_df: DataFrame,
        keys_df: DataFrame | None = None,
        base_filter: Column | None = None,
    ) -> DataFrame:
        """Return the rows matching the batch's keys, filtering both tables before merging them.

        Pass the batch's keys as ``keys_df`` if their size has already been checked for broadcast.
        Only base rows that satisfy ``base_filter`` are read.
        """
        keys_df = self._keys_of(batch_df) if keys_df is None else keys_df
        base_df, recent_df = (
            join_null_safe(
                self._warehouse.read(table), keys_df, self._keys, "left_semi"
            )
            for table in (self._base, self._recent)
        )
        if base_filter is not None:
            base_df = base_df.filter(base_filter)
        return recent_df.unionByName(
            join_null_safe(base_df, recent_df, self._keys, "left_anti")
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        base_df = self._warehouse.replace(self._base, df.select(*self._schema))
        if self._warehouse.size_in_bytes(self._recent):
            self._warehouse.replace(self._recent, base_df.limit(0))

    def put(
        self,
        df: DataFrame,
        keep: Column | None = None,
        keys_df: DataFrame | None = None,
    ) -> None:
        """Write ``df``, replacing all existing rows with the same keys.

        Deletes must remain as tombstones to mask the base rows until compaction drops the rows
        that don't satisfy ``keep``. If ``keys_df`` is given, ``df`` is read only once and doesn't
        need to be materialized.
        """
        size_of = self._warehouse.size_in_bytes
        if size_of(self._recent) >= COMPACTION_RATIO * size_of(self._base):
            merged_df = self._overlay(self.read(), df, keys_df)
            self.replace(merged_df if keep is None else merged_df.filter(keep))
        else:
            merged_df = self._overlay(self._warehouse.read(self._recent), df, keys_df)
            self._warehouse.replace(self._recent, merged_df)

    def merge(
        self,
        batch_df: DataFrame,
        resolve: Resolver,
        keep: Column | None = None,
        base_filter: Column | None = None,
    ) -> None:
        """Replace the rows matching the batch's keys with ``resolve(existing_df, batch_df)``.

        ``resolve`` must return rows for exactly those keys. Use ``base_filter`` to skip base rows
        that can't affect its result.
        """
        keys_df = self._keys_of(batch_df)
        self.put(
            resolve(self.read_for(batch_df, keys_df, base_filter), batch_df),
            keep,
            keys_df,
        )

    def upsert(self, batch_df: DataFrame, order_columns: Sequence[str]) -> None:
        """Idempotently upsert a batch, keeping the latest row per key by ``order_columns``.

        Base rows older than the entire batch would be superseded anyway. Filtering them out lets
        Parquet skip their row groups, or all row groups if the batch is newer than the base.
        """
        self.merge(
            batch_df,
            lambda existing_df, new_df: latest_per_key(
                existing_df.unionByName(new_df), self._keys, order_columns
            ),
            base_filter=_at_least_batch_min(batch_df, order_columns[0]),
        )

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df.select(*self._keys))

    def _overlay(
        self,
        existing_df: DataFrame,
        updates_df: DataFrame,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        keys_df = self._keys_of(updates_df) if keys_df is None else keys_df
        return join_null_safe(existing_df, keys_df, self._keys, "left_anti").union(
            updates_df.select(*self._schema)
        )


def _at_least_batch_min(batch_df: DataFrame, column: str) -> Column:
    """Build a filter for values at or above the column's batch minimum, with nulls sorted first."""
    # Collect the value as a string to avoid Python's time zone conversion of timestamps.
    min_row = batch_df.orderBy(column).select(F.col(column).cast("string")).first()
    if min_row is None or min_row[0] is None:
        return F.lit(True)
    return F.col(column) >= F.lit(min_row[0]).cast(batch_df.schema[column].dataType)
