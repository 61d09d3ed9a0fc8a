"""The bronze layer: source files loaded into tables, with source values kept as raw strings."""

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.concurrency import run_concurrently
from coverlake.operators.statistics import count_where, value_counts
from coverlake.sources.layouts import (
    FLAGS_CSV,
    LINE_TABLES,
    RATES_CSV,
    SOURCE1_CSV,
    read_csv,
)
from coverlake.sources.lines import restore_files
from coverlake.sources.tables import SCHEMAS, Schema, read_table, table_path
from coverlake.sources.warehouse import Warehouse

BRONZE_SCHEMAS: Mapping[str, Schema] = {
    "source1": SOURCE1_CSV.columns,
    "source2": SCHEMAS["source2"],
    "exchange_rates": RATES_CSV.columns,
    "secured_flags": FLAGS_CSV.columns,
}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types don't match its declared schema."""


def require_schema(feed: str, rows: DataFrame) -> None:
    """Validate a feed against its declared schema. Extra columns must be strings."""
    actual = dict(rows.dtypes)
    declared = BRONZE_SCHEMAS[feed]
    mismatches = [
        f"{column} is {actual.get(column, 'missing')} instead of {expected}"
        for column, expected in {**dict.fromkeys(actual, "string"), **declared}.items()
        if actual.get(column) != expected
    ]
    if mismatches:
        raise SchemaMismatchError(f"{feed}: {'; '.join(mismatches)}")


def _snake_case(name: str) -> str:
    return re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def read_feed(spark: SparkSession, feed: str, path: str) -> DataFrame:
    """Read a feed's source files into a DataFrame for its bronze table."""
    match feed:
        case "source1":
            return read_csv(spark, path, SOURCE1_CSV)
        case "source2":
            raw_df = spark.read.parquet(path)
            return raw_df.toDF(*map(_snake_case, raw_df.columns))
        case "exchange_rates":
            return read_csv(spark, path, RATES_CSV)
        case "secured_flags":
            return read_csv(spark, path, FLAGS_CSV).distinct()
    raise ValueError(
        f"Unknown feed {feed!r}; expected one of {', '.join(BRONZE_SCHEMAS)}"
    )


def load_bronze(warehouse: Warehouse, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Overwrite the bronze table of each feed in ``paths`` and return the stored tables by feed.

    All schemas are validated before anything is written, so a bad delivery leaves the whole
    previous load intact. The written files are validated again before they are published.
    """
    feeds = {
        feed: read_feed(warehouse.spark, feed, path) for feed, path in paths.items()
    }
    for feed, df in feeds.items():
        require_schema(feed, df)
    load_tasks = (
        partial(
            warehouse.replace, f"bronze.{feed}", df, check=partial(require_schema, feed)
        )
        for feed, df in feeds.items()
    )
    return dict(zip(feeds, run_concurrently(warehouse.spark, *load_tasks)))


def link_bronze(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return a scratch warehouse exposing a folder's input tables as bronze, without copying."""
    warehouse = Warehouse.scratch(spark)
    for feed in BRONZE_SCHEMAS:
        warehouse.link(f"bronze.{feed}", table_path(data_dir, feed), SCHEMAS[feed])
    return warehouse


def unpack_delivery(warehouse: Warehouse, data_dir: str, *feeds: str) -> dict[str, str]:
    """Restore the given feeds' archived files from ``data_dir`` and return each feed's path."""
    archives = {layout.table: archive for archive, layout in LINE_TABLES.items()}

    def unpack_feed(feed: str) -> str:
        if feed not in archives:
            return table_path(data_dir, feed)
        landing_dir = warehouse.folder(f"landing/{feed}")
        restore_files(
            read_table(warehouse.spark, data_dir, archives[feed]), landing_dir
        )
        return landing_dir

    paths = run_concurrently(
        warehouse.spark, *(partial(unpack_feed, feed) for feed in feeds)
    )
    return dict(zip(feeds, paths))


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of each table: data type, row count, null count and distinct count."""
    column_types = {
        f"{table}.{column}": data_type
        for table, df in tables.items()
        for column, data_type in df.dtypes
    }
    type_map = F.map_from_arrays(
        F.lit(list(column_types)), F.lit(list(column_types.values()))
    )
    return (
        value_counts(tables, "table_name")
        .groupBy("table_name", "column_name")
        .agg(
            type_map[F.concat_ws(".", "table_name", "column_name")].alias("data_type"),
            F.sum("count").alias("row_count"),
            count_where(F.col("value").isNull()).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def _load_archived(
    spark: SparkSession, data_dir: str, *feeds: str
) -> dict[str, DataFrame]:
    warehouse = Warehouse.scratch(spark)
    return load_bronze(warehouse, unpack_delivery(warehouse, data_dir, *feeds))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four feeds from their files and profile every column of the stored tables."""
    return describe_tables(_load_archived(spark, data_dir, *BRONZE_SCHEMAS))


def bronze_load_source1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source1 CSV files, preserving leading zeros, blanks and malformed dates."""
    return _load_archived(spark, data_dir, "source1")["source1"]


def bronze_load_source2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source2 Parquet files using their embedded schema, ignoring marker files."""
    return _load_archived(spark, data_dir, "source2")["source2"]


def bronze_load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange rate files with typed rates and dates. Malformed values become null."""
    return _load_archived(spark, data_dir, "exchange_rates")["exchange_rates"]


def bronze_load_secured_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the secured indicator files, deduplicating on client number and indicator."""
    return _load_archived(spark, data_dir, "secured_flags")["secured_flags"]
