"""Synthetic text and table helpers for the corpus tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverlake.llm.tables import SCHEMAS
from coverlake.operators.skew import MIN_ROWS_SETTING
from coverlake.sources.tables import as_ddl, table_path
from tests.support import NO_COALESCE_CONF, NO_BROADCAST_CONF

# Force small tables through the code paths used for large ones.
LARGE_DATA_CONF = NO_BROADCAST_CONF | NO_COALESCE_CONF | {MIN_ROWS_SETTING: "5"}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "copy copies count digest document fingerprint group host item lot node place quality rate "
    "row score shuffle_key size start uniform verdict weight words"
).split()


def generate_text(seed, num_words=120):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(as_ddl(schema)))
    return pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame for a corpus table name or schema, adding columns with colliding names."""
    table = make_arrow_table(
        SCHEMAS[schema] if isinstance(schema, str) else schema, rows
    )
    for name in sorted(set(CLASHING_NAMES) - set(table.column_names)):
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text, ...) tuples."""
    return make_df(spark, "documents", rows)


def write_corpus(data_dir, **tables):
    """Write all corpus tables from lists of tuples. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def read_rows(data_dir, name):
    """Read a corpus table from Parquet as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
