"""Input table schemas and readers. Each table is a ``<data_dir>/<name>.parquet`` file or folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]
"""An ordered mapping of column names to Spark types."""

# The columns delivered by each source system, in order.
SOURCE1_STRING_COLUMNS = (
    "data_source",
    "client_group",
    "client_number",
    "client_amount",
    "currency",
    "number_of_employees",
    "client_location",
    "client_since",
    "eligible_for_discount",
    "snapshot_date",
)
SOURCE2_STRING_COLUMNS = (
    "source_system",
    "client_group",
    "client_number",
    "client_amount",
    "currency",
    "number_of_employees",
    "client_since",
    "has_loan",
    "snapshot_date",
)


def string_schema(*names: str) -> dict[str, str]:
    """Build a schema in which every column is a string."""
    return dict.fromkeys(names, "string")


_SOURCE1_SCHEMA = {"row_id": "bigint", **string_schema(*SOURCE1_STRING_COLUMNS)}
_RATES_SCHEMA = {
    "row_id": "bigint",
    "currency": "string",
    "exchange_rate": "double",
    "snapshot_date": "date",
}
_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

SCHEMAS: Mapping[str, Schema] = {
    "source1": _SOURCE1_SCHEMA,
    "source2": string_schema(*SOURCE2_STRING_COLUMNS),
    "source1_daily": {**_SOURCE1_SCHEMA, "received_at": "timestamp_ntz"},
    "exchange_rates": _RATES_SCHEMA,
    "rate_corrections": _RATES_SCHEMA,
    "secured_flags": string_schema("client_number", "client_secured_ind"),
    "flag_changes": {
        "change_id": "bigint",
        **string_schema("client_number", "client_secured_ind", "change_type"),
        "changed_at": "timestamp_ntz",
    },
    "source1_lines": _LINES_SCHEMA,
    "rate_lines": _LINES_SCHEMA,
    "flag_lines": _LINES_SCHEMA,
}


def as_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_delivery(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the table's declared schema, avoiding a schema inference job."""
    return spark.read.schema(as_ddl(SCHEMAS[name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data folder."""
    return read_delivery(spark, table_path(data_dir, name), name)
