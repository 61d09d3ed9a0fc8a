"""Tests that keyed table upserts limit I/O and that data skipping does not affect results."""

import pytest
from pyspark.sql import functions as F

from coverlake.sources.keyed_table import KeyedTable
from coverlake.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST_CONF,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    count_written_rows,
)

STORED_ROW_COUNT = 10_000


def make_versioned_df(spark, version, row_count):
    return materialize(
        spark.range(row_count, numPartitions=1).withColumn("version", F.lit(version))
    )


@pytest.fixture
def table(spark, warehouse):
    table = KeyedTable(
        warehouse, "silver.t", {"id": "bigint", "version": "int"}, ["id"]
    )
    table.replace(make_versioned_df(spark, 1, STORED_ROW_COUNT))
    return table


def test_upsert_of_newer_batch_skips_base_scan(spark, table):
    batch_df = make_versioned_df(spark, 2, 10)
    assert count_scanned_rows(spark, lambda: table.upsert(batch_df, ["version"])) < 100
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (1, STORED_ROW_COUNT - 10),
        (2, 10),
    ]


def test_upsert_writes_each_row_once(spark, table):
    batch_df = make_versioned_df(spark, 2, 10)
    assert count_written_rows(spark, lambda: table.upsert(batch_df, ["version"])) == 10


@pytest.mark.parametrize("changes", [{}, NO_BROADCAST_CONF])
def test_upsert_handles_ties_nulls_duplicates_and_late_rows(spark, warehouse, changes):
    schema = {"id": "int", "day": "date", "turn": "int"}

    def materialize_rows(rows):
        raw_df = spark.createDataFrame(rows, "id int, day string, turn int").coalesce(1)
        return materialize(raw_df.withColumn("day", F.col("day").cast("date")))

    monday, tuesday = "2024-03-04", "2024-03-05"
    table = KeyedTable(warehouse, "silver.t", schema, ["id"])
    table.replace(
        materialize_rows([*((key, monday, 5) for key in (None, 1, 2, 3)), (4, None, 5)])
    )
    batches = [
        [
            (1, monday, 4),
            (4, monday, 0),
            (None, tuesday, 0),
            (5, tuesday, 1),
            (5, tuesday, 1),
        ],
        [(2, None, 9), (5, tuesday, 2)],
        [(3, "0001-01-01", 9)],
        [],
    ]
    with settings(spark, changes):
        for batch in batches:
            table.upsert(materialize_rows(batch), ["day", "turn"])
    assert collect_sorted_rows(
        table.read().selectExpr("id", "string(day)", "turn")
    ) == [
        (None, tuesday, 0),
        *((key, monday, 5) for key in (1, 2, 3)),
        (4, monday, 0),
        (5, tuesday, 2),
    ]
