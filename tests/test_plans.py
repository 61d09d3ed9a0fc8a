"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coverlake.operators.flags import SecuredFlags
from coverlake.operators.joins import BROADCAST_SETTING, join_salted
from coverlake.operators.skew import MIN_ROWS_SETTING
from coverlake.plans import questions, steps
from coverlake.plans.book import Book
from coverlake.plans.silver import silver_stage_counts
from coverlake.sources import files
from coverlake.sources.scratch import materialize
from tests.support import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    flag_row,
    collect_sorted_rows,
    settings,
    make_input_df,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(plan):
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


def test_silver_shuffles_and_sorts_once(spark, small_dir, plan_of):
    plan = plan_of(Book.from_folder(spark, small_dir).silver())
    counts = count_operators(plan)
    assert (counts["Exchange"], counts["Sort"], counts["BroadcastHashJoin"]) == (
        1,
        1,
        2,
    )
    assert "Python" not in plan


def test_skewed_group_adds_one_pass_with_filter_pushdown(spark, small_dir, plan_of):
    low_skew_threshold_conf = {
        MIN_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "8",
    }
    with settings(spark, low_skew_threshold_conf):
        plan = plan_of(Book.from_folder(spark, small_dir).silver())
    counts = count_operators(plan)
    assert (counts["Exchange"], counts["Scan"]) == (3, 8)
    assert len(re.findall(r"PushedFilters: .*EqualTo\(client_group,4700\)", plan)) == 2


def test_stage_counts_use_single_pass(spark, small_dir, plan_of):
    assert count_operators(plan_of(silver_stage_counts(spark, small_dir)))["Scan"] == 4


def test_sparse_client_flags_are_not_broadcast_despite_small_files(spark, plan_of):
    clients_df = spark.range(30_000).selectExpr("int(id * 512) AS client_number")
    flags = SecuredFlags(clients_df.selectExpr("*", "'Y' AS client_secured_ind"))
    with settings(spark, {BROADCAST_SETTING: "1000000"}):
        flagged_df = flags.attach(clients_df)
    assert (
        sum(files.size_in_bytes(spark, path) for path in flagged_df.inputFiles())
        < 1_000_000
    )
    assert "Broadcast" not in plan_of(flagged_df)


@pytest.mark.parametrize("client, expected", [(None, None), (0, True)])
def test_null_and_placeholder_clients_are_spread_across_partitions(
    spark, client, expected
):
    flags = SecuredFlags(make_input_df(spark, "secured_flags", [flag_row(0, "Y")]))
    df = spark.range(800).selectExpr("string(id) AS client_group")
    df = materialize(df.withColumn("client_number", F.lit(client).cast("int")))
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            flags.attach(df).select("client_secured_ind", F.spark_partition_id())
        )
    assert [row[0] for row in actual] == [expected] * 800
    assert max(Counter(actual).values()) < 400


def test_salted_join_spreads_hot_key_and_preserves_rows(spark):
    skewed_df = materialize(
        spark.range(900).selectExpr("id", "if(id % 3 = 0, id, 0) AS key")
    )
    lookup_df = materialize(spark.range(500).selectExpr("id AS key", "-id AS value"))
    with settings(
        spark, NO_BROADCAST_CONF | NO_COALESCE_CONF | {MIN_ROWS_SETTING: "50"}
    ):
        joined_df = join_salted(skewed_df, lookup_df, "key", spread_by="id")
        actual = collect_sorted_rows(
            joined_df.withColumn("task", F.spark_partition_id())
        )
    assert [row[:3] for row in actual] == [
        (n, k, -k if k < 500 else None) for n, k in collect_sorted_rows(skewed_df)
    ]
    assert max(Counter(row[3] for row in actual).values()) < 400


@pytest.mark.parametrize("limit, shuffled", [(1_000, 2), (1_000_000, 0)])
def test_lookups_are_broadcast_only_within_size_limit(
    spark, small_dir, plan_of, limit, shuffled
):
    with settings(spark, NO_BROADCAST_CONF | {BROADCAST_SETTING: str(limit)}):
        counts = count_operators(plan_of(Book.from_folder(spark, small_dir).silver()))
    assert (counts["SortMergeJoin"], counts["BroadcastExchange"]) == (
        shuffled,
        2 - shuffled,
    )


@pytest.mark.parametrize(
    "job", [steps.convert_with_latest_rate, steps.attach_secured_flag]
)
def test_lookups_do_not_shuffle_positions(spark, small_dir, plan_of, job):
    assert count_operators(plan_of(job(spark, small_dir)))["Exchange"] == 0


def test_scan_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(steps.classify_enterprise_size(spark, small_dir))
    assert "ReadSchema: struct<row_id:bigint,number_of_employees:string>" in plan


def test_client_query_pushes_down_filter_and_projection(spark, small_dir, plan_of):
    plan = plan_of(questions.client_secured_amount(spark, small_dir))
    assert "EqualTo(client_number,6991)" in plan
    assert "ReadSchema: struct<client_number:int,secured_amount:double>" in plan


def test_superseded_positions_are_dropped_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        Book.from_folder(spark, small_dir).standing
    )


def test_non_contiguous_client_flags_are_packed_within_broadcast_limit(spark, plan_of):
    clients_df = spark.range(30_000).selectExpr("int(id * 14) AS client_number")
    indicator_expr = "if(client_number % 3 = 0, 'N', 'Y') AS client_secured_ind"
    with settings(spark, {BROADCAST_SETTING: "150000"}):
        flagged_df = SecuredFlags(clients_df.selectExpr("*", indicator_expr)).attach(
            clients_df
        )
    assert count_operators(plan_of(flagged_df))["Exchange"] == 0
    assert collect_sorted_rows(flagged_df) == [
        (14 * n, n % 3 != 0) for n in range(30_000)
    ]


@pytest.mark.parametrize("changes", [{}, NO_BROADCAST_CONF])
def test_packed_flags_return_one_row_per_distinct_raw_value(spark, changes):
    client_numbers = [-(2**31), -1, 0, 2047, 2048, 2**31 - 1]
    flag_rows = [
        flag_row(n, flag)
        for n in client_numbers
        for flag in ("Y", "Y", "N", "y", None, None)
    ]
    clients_df = spark.createDataFrame(
        [(n,) for n in (*client_numbers, None, 5)], "client_number int"
    )
    with settings(spark, changes):
        actual = collect_sorted_rows(
            SecuredFlags(make_input_df(spark, "secured_flags", flag_rows)).attach(
                clients_df
            )
        )
    expected_matches = [
        (n, is_secured)
        for n in client_numbers
        for is_secured in (True, False, None, None)
    ]
    assert Counter(actual) == Counter([*expected_matches, (None, None), (5, None)])


def test_silver_shuffle_excludes_helper_columns_and_scales_partitions(
    spark, small_dir, plan_of
):
    with settings(
        spark, {MIN_ROWS_SETTING: "100", "spark.coverlake.rowsPerTask": "100"}
    ):
        plan = plan_of(Book.from_folder(spark, small_dir).silver())
    columns, num_partitions = re.findall(
        r"Exchange\nInput (.*)\nArguments: hash.*, (\d+)\)", plan
    )[-1]
    assert (
        "amount_eur" in columns and "_claim" not in columns and "_turn" not in columns
    )
    assert int(num_partitions) > 15
