"""Tests for value_counts on tables too large for the session's default partitioning."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from coverlake.operators.sizing import TASK_ROWS_SETTING
from coverlake.operators.statistics import value_counts
from tests.support import collect_sorted_rows, settings, count_shuffled_rows


def test_partitions_stay_within_rows_per_task_limit(spark):
    df = spark.range(6000).selectExpr(
        "string(id % 5000) AS rare",
        "CASE id % 5 WHEN 0 THEN '' WHEN 1 THEN 'EUR' END AS common",
    )
    with settings(spark, {"spark.coverlake.rowsPerTask": "400"}):
        counts_df = value_counts({"rows": df}).filter("count > 0")
        actual = collect_sorted_rows(
            counts_df.select("column_name", "value", "count", F.spark_partition_id())
        )
    expected_counts = Counter(
        cell for row in collect_sorted_rows(df) for cell in zip(df.columns, row)
    )
    assert (
        len(actual) == len(expected_counts)
        and {row[:2]: row[2] for row in actual} == expected_counts
    )
    assert max(Counter(row[3] for row in actual).values()) <= 400


def test_shuffles_rare_values_once_and_preaggregates_low_cardinality_columns(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "id", "id % 3 AS code", "'EUR' AS unit"
    )
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        assert (
            count_shuffled_rows(spark, lambda: value_counts({"rows": df}).collect())
            < 6100
        )


@pytest.mark.parametrize("hot", ["NULL", "''", "'0'"])
def test_preaggregates_hot_value_in_high_cardinality_column(spark, hot):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        f"if(id % 2 = 0, {hot}, string(id)) v"
    )
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        assert (
            count_shuffled_rows(spark, lambda: value_counts({"rows": df}).collect())
            < 10_100
        )


@pytest.mark.parametrize("size", [0, 3000])
@pytest.mark.parametrize(
    "columns", [["varied"], ["void"], ["varied", "twin", "plain", "void"]]
)
def test_counts_nulls_empty_strings_and_duplicate_rows_exactly(spark, size, columns):
    high_cardinality_expr = (
        "CASE WHEN id < 2 THEN NULL WHEN id = 2 THEN '' ELSE concat(id, ' ') END"
    )
    base_df = spark.range(size).selectExpr(
        f"{high_cardinality_expr} AS varied",
        f"if(id % 3 = 0, '5 ', {high_cardinality_expr}) AS twin",
        "elt(int(id % 3) + 1, 'eur', 'EUR', '') AS plain",
        "string(NULL) AS void",
    )
    df = base_df.union(base_df).select(columns)
    with settings(spark, {TASK_ROWS_SETTING: "600"}):
        actual = collect_sorted_rows(value_counts({"rows": df}).drop("origin"))
    expected_counts = Counter(
        cell for row in collect_sorted_rows(df) for cell in zip(columns, row)
    )
    expected = [(*cell, count) for cell, count in expected_counts.items()]
    assert Counter(actual) == Counter(
        [*expected, *((name, None, 0) for name in columns)]
    )
