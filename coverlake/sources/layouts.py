"""Layout definitions and readers for the CSV feeds."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.fields import field_at, is_non_blank, split_fields
from coverlake.functions.parsing import parse_as
from coverlake.sources.tables import SOURCE1_STRING_COLUMNS, Schema, string_schema


@dataclass(frozen=True)
class CsvLayout:
    """The columns of a CSV feed in positional order, with their bronze types."""

    table: str
    columns: Schema
    separator: str = ","

    @property
    def header_names(self) -> list[str]:
        """The expected header names. The exported row index column is unnamed."""
        return ["" if name == "row_id" else name for name in self.columns]

    def by_position(self, fields: Column) -> list[Column]:
        """Extract one raw string per layout column from a line's array of fields."""
        return [field_at(fields, index + 1) for index in range(len(self.columns))]

    def typed(self, raw_columns: Sequence[Column]) -> list[Column]:
        """Parse raw string columns into the layout's named, typed columns."""
        return [
            parse_as(column, data_type).alias(name)
            for column, (name, data_type) in zip(
                raw_columns, self.columns.items(), strict=True
            )
        ]


SOURCE1_CSV = CsvLayout("source1", string_schema("row_id", *SOURCE1_STRING_COLUMNS))
RATES_CSV = CsvLayout(
    "exchange_rates",
    {
        "row_id": "string",
        "currency": "string",
        "exchange_rate": "double",
        "snapshot_date": "date",
    },
)
FLAGS_CSV = CsvLayout(
    "secured_flags",
    {"client_number": "int", "client_secured_ind": "string"},
    separator=";",
)

LINE_TABLES = {
    "source1_lines": SOURCE1_CSV,
    "rate_lines": RATES_CSV,
    "flag_lines": FLAGS_CSV,
}
"""The input tables that archive CSV files line by line, with the layout of those files."""

LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
"""Options for Spark's text reader, batch or streaming."""


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read a CSV file or folder by field position, ignoring header names."""
    return parse_records(spark.read.options(**LINE_OPTIONS).text(path), layout).drop(
        "file_path"
    )


def parse_records(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse a text file scan into typed records with their ``file_path``.

    Parsing is permissive: short records are padded with nulls, extra fields are dropped, and an
    unparseable value becomes null without affecting the rest of its record.
    """
    line = F.col("value")
    path = F.col("_metadata.file_path")
    first_block_id = F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64(path))
    is_first_line = F.arrow_udf(_mark_run_starts, "boolean").asNondeterministic()
    return (
        lines_df.filter(is_non_blank(line))
        .select(line, path, is_first_line(first_block_id).alias("is_header"))
        .filter(~F.col("is_header"))
        .select("file_path", split_fields(line, layout.separator).alias("fields"))
        .select("file_path", *layout.typed(layout.by_position(F.col("fields"))))
    )


def _mark_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each non-null value that differs from the previous value read by the task.

    A window function would shuffle every line. This UDF sends only one integer per line to Python.
    """
    last_value = pa.nulls(1, pa.int64())
    for batch in batches:
        shifted = pa.concat_arrays([last_value, batch])
        yield pc.and_(
            batch.is_valid(), pc.not_equal(batch, shifted[:-1]).fill_null(True)
        )
        last_value = shifted[-1:]
