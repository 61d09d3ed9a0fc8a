"""CSV exports for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.sources import files
from coverlake.sources.tables import Schema, as_ddl

# RFC 4180 without trimming. By default, Spark escapes with backslashes and strips whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches the files and folders written by a complete or partial export.
_EXPORT_FILE_GLOB = "{part-*.csv*,_SUCCESS,_temporary,.spark-staging-*}"


class IncompleteExportError(RuntimeError):
    """Raised when the last export to a folder did not complete."""


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write the rows as CSV files with headers, overwriting any previous export.

    Nulls are written as empty fields and empty strings as ``""``. Raises ``FileExistsError`` if the
    folder contains unrelated files, so a mistyped path can't cause data loss.
    """
    spark = rows.sparkSession
    if files.count_entries(spark, folder) > files.count_entries(
        spark, folder, _EXPORT_FILE_GLOB
    ):
        raise FileExistsError(f"{folder} holds files that aren't part of an export")
    rows.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def read_export(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read a completed export. Multiline values are supported; empty strings are read as null."""
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        raise IncompleteExportError(folder)
    reader = spark.read.schema(as_ddl(schema)).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, mode="FAILFAST")
