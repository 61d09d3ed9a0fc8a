"""Tests for matching rows with missing client numbers when signatures exceed the broadcast limit."""

import pytest

from coverlake.operators.joins import BROADCAST_SETTING
from coverlake.plans.matching import propose_clients
from tests.support import collect_sorted_rows, settings, count_shuffled_rows

KNOWN_ROW_COUNT = 10_000


def collect_proposed_matches(spark):
    known_df = spark.range(1, KNOWN_ROW_COUNT + 1).selectExpr(
        "id",
        "int(id) AS digits",
        "string(id) AS client_group",
        "date_from_unix_date(int(id)) AS onboarding_date",
        "double(id) AS original_amount",
        "int(id % 50) AS number_of_employees",
        "'EUR' AS original_currency",
    )
    unmatched_df = (
        known_df.filter("id % 100 = 0")
        .drop("digits")
        .selectExpr("*", "int(null) AS digits")
    )
    matches_df = propose_clients(unmatched_df, known_df)
    return collect_sorted_rows(
        matches_df.select("id", "proposed_client_number", "confidence")
    )


@pytest.fixture(scope="module")
def expected(spark):
    rows = collect_proposed_matches(spark)
    assert [row[:2] for row in rows] == [
        (n, n) for n in range(100, KNOWN_ROW_COUNT + 1, 100)
    ]
    return rows


def test_unneeded_attributes_and_signatures_are_filtered_before_shuffle(
    spark, expected
):
    actual = []
    with settings(spark, {BROADCAST_SETTING: "50000"}):
        assert (
            count_shuffled_rows(
                spark, lambda: actual.extend(collect_proposed_matches(spark))
            )
            < 3 * KNOWN_ROW_COUNT
        )
    assert actual == expected


def test_saturated_filter_and_small_partitions_do_not_change_matches(spark, expected):
    with settings(
        spark, {BROADCAST_SETTING: "3000", "spark.coverlake.rowsPerTask": "1000"}
    ):
        assert collect_proposed_matches(spark) == expected
