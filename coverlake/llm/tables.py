"""Corpus tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.joins import broadcast_if_small
from coverlake.sources.tables import Schema, string_schema, as_ddl, table_path

SCHEMAS: Mapping[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        **string_schema("text", "lang", "source"),
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", **string_schema("url", "html")},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        **string_schema("role", "text"),
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
}

DOCUMENT = "document"
"""Name of the document join key column in intermediate results; see :func:`document_key`."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(as_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_digest() -> Column:
    """Hash ``text`` to distinguish documents with a null or duplicate ``doc_id``."""
    return F.xxhash64("text")


def document_key() -> Column:
    """Build a key that identifies a document without carrying its text. Sorts by id, nulls last."""
    fields = (
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        text_digest().alias("digest"),
    )
    return F.struct(*fields).alias(DOCUMENT)


def semi_join_documents(documents: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the materialized table ``doc_keys``."""
    return _join_on_document_key(documents, doc_keys, "left_semi")


def anti_join_documents(documents: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the materialized table ``doc_keys``."""
    return _join_on_document_key(documents, doc_keys, "left_anti")


def _join_on_document_key(
    documents: DataFrame, doc_keys: DataFrame, how: str
) -> DataFrame:
    """Join on the document key, nesting each row in a struct to avoid column name collisions."""
    keyed_rows = documents.select(document_key(), F.struct("*").alias("row"))
    return keyed_rows.join(
        broadcast_if_small(doc_keys.select(DOCUMENT)), DOCUMENT, how
    ).select("row.*")


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``n_folds``. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )
