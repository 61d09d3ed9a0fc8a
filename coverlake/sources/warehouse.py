"""Parquet tables under one root folder, registered in the session's catalog."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from coverlake.concurrency import run_concurrently
from coverlake.sources import files
from coverlake.sources.scratch import new_scratch_folder
from coverlake.sources.tables import Schema, as_ddl

_BLUE_GREEN_SLOTS = ("blue", "green")


class StaleRowsError(RuntimeError):
    """Raised when a DataFrame reads from a table version that has since been replaced."""


def _reads_from(df: DataFrame, folder: str) -> bool:
    input_dirs = {unquote(path).rpartition("/")[0] for path in df.inputFiles()}
    return any(
        files.qualify_path(df.sparkSession, input_dir) == folder
        for input_dir in input_dirs
    )


class Warehouse:
    """Manages tables named ``layer.table``, each stored under ``<root>/<layer>/<table>``.

    Plain Parquet has no transactions, so tables are replaced blue/green: new data is written to the
    inactive slot, then a marker file is updated to activate it. The marker is the source of truth
    for the active slot. It is empty for blue and holds one byte for green, so even an interrupted
    write leaves it in a valid state. Each table supports only one writer at a time.

    The catalog only maps names to locations, and is repaired whenever it is found to disagree with
    the marker. A run can therefore fail at any point, and a later application can recover the tables
    even without a metastore. ``prefix`` is prepended to database names to isolate warehouses.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for a one-off run, isolated from published tables."""
        return cls(spark, new_scratch_folder(spark), f"run{uuid.uuid4().hex[:12]}_")

    def catalog_name(self, table: str) -> str:
        """Return the prefixed table name to use in SQL."""
        return self.prefix + table

    def folder(self, name: str) -> str:
        """Return a path under the warehouse root, for exports, landing zones and checkpoints."""
        return f"{self.root}/{name}"

    def location(self, table: str) -> str:
        """Return the path of the table's active slot."""
        return self._side(table, self._live_side(table) or 0)

    def is_published(self, table: str) -> bool:
        """Return whether any run has completed a :meth:`replace` of the table."""
        slot = self._live_side(table)
        return slot is not None and files.exists(self.spark, self._side(table, slot))

    def size_in_bytes(self, table: str) -> int:
        """Return the total size of the table's files."""
        return files.size_in_bytes(self.spark, self.location(table))

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table or view by name."""
        name = self.catalog_name(table)
        catalog = self.spark.catalog
        if not catalog.tableExists(name):
            self._register(table, self.location(table))
        else:
            self._follow_marker(table)
        catalog.refreshTable(name)
        return self.spark.table(name)

    def declare(
        self, table: str, schema: Schema, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a table in the catalog if needed, keeping any data from earlier runs."""
        if self.spark.catalog.tableExists(self.catalog_name(table)):
            self._follow_marker(table)
        else:
            location = self.location(table)
            files.make_folder(self.spark, location)
            self._register(table, location, schema, partition_by)

    def link(self, table: str, path: str, schema: Schema) -> None:
        """Register external Parquet files as a table. The files are never written to."""
        self._register(table, files.qualify_path(self.spark, path), schema)

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self._create_layer(view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(view)} AS {query}")

    def replace(
        self,
        table: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or fully overwrite the table, and return the published version.

        ``df`` may be derived from the current version of the table, but not from an earlier one.
        ``check`` validates the staged data before it becomes visible to readers, and can block
        publication by raising an error. ``options`` are passed to the Parquet writer.
        """
        self._follow_marker(table)
        inactive_slot = 1 - (self._live_side(table) or 0)
        target_path = self._side(table, inactive_slot)
        if files.exists(self.spark, target_path) and _reads_from(df, target_path):
            raise StaleRowsError(
                f"The rows for {table} come from the files that they would overwrite."
            )
        df.write.options(**options or {}).parquet(target_path, mode="overwrite")
        if check:
            check(self.spark.read.parquet(target_path))
        files.write_bytes(self.spark, self._marker(table), bytes(inactive_slot))
        self._register(table, target_path, dict(df.dtypes))
        return self.spark.table(self.catalog_name(table))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace independent tables concurrently."""
        tasks = (partial(self.replace, table, df) for table, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *tasks)))

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions of a declared table that are present in ``df``.

        ``df`` may be derived from the table itself: Spark stages the output and swaps the partitions
        in only after all tasks have succeeded.
        """
        name = self.catalog_name(table)
        df.select(self.spark.table(name).columns).write.insertInto(name, overwrite=True)

    def rewrite_partitions(
        self, table: str, df: DataFrame, partition_by: str, max_file_rows: int
    ) -> None:
        """Like :meth:`replace_partitions`, but for existing partitions and with a row limit per file."""
        writer = df.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_file_rows
        )
        writer.parquet(self.location(table), mode="overwrite", partitionBy=partition_by)
        self.spark.catalog.refreshTable(self.catalog_name(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a declared table."""
        name = self.catalog_name(table)
        df.select(self.spark.table(name).columns).write.insertInto(name)

    def _home(self, table: str) -> str:
        return self.folder(table.replace(".", "/"))

    def _marker(self, table: str) -> str:
        return f"{self._home(table)}/_live"

    def _live_side(self, table: str) -> int | None:
        if files.exists(self.spark, self._marker(table)):
            return files.size_in_bytes(self.spark, self._marker(table))
        # Backward compatibility: version 0.1 wrote one file per replacement instead of a marker.
        release_count = files.count_entries(
            self.spark, f"{self._home(table)}/_releases"
        )
        return release_count % len(_BLUE_GREEN_SLOTS) if release_count else None

    def _side(self, table: str, slot: int) -> str:
        return f"{self._home(table)}/{_BLUE_GREEN_SLOTS[slot]}"

    def _follow_marker(self, table: str) -> None:
        """Sync the catalog with the marker, in case a run failed between the two updates."""
        name = self.catalog_name(table)
        if self.is_published(table) and self.spark.catalog.tableExists(name):
            metadata = dict(
                row[:2] for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
            )
            active_path = self.location(table)
            if files.qualify_path(self.spark, metadata["Location"]) != active_path:
                self._register(
                    table,
                    active_path,
                    dict(self.spark.read.parquet(active_path).dtypes),
                )

    def _create_layer(self, table: str) -> None:
        layer = table.partition(".")[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.catalog_name(layer)} LOCATION :folder",
            {"folder": self.folder(layer)},
        )

    def _register(
        self,
        table: str,
        path: str,
        schema: Schema | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Point the table's catalog entry at ``path``, atomically unless the schema changes.

        The tables are external, so dropping one deletes no files.
        """
        name = self.catalog_name(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            existing_columns = [
                row[:2] for row in self.spark.sql(f"DESCRIBE {name}").collect()
            ]
            if existing_columns == list(schema.items()):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
                catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        else:
            self._create_layer(table)
        columns_clause = f"({as_ddl(schema)})" if schema else ""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} {columns_clause} USING parquet {partition_clause} "
            "OPTIONS (partitionOverwriteMode 'dynamic') LOCATION :path",
            {"path": path},
        )
        inferred_columns = [] if schema else catalog.listColumns(name)
        if partition_by or any(column.isPartition for column in inferred_columns):
            catalog.recoverPartitions(name)
