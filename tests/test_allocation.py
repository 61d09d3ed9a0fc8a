"""Tests for cap allocation: worked examples, and each group split level against a reference implementation."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from coverlake.functions.money import to_exact
from coverlake.operators.allocation import (
    CAP_EUR,
    allocate_cap,
    allocate_cap_by_row,
    plan_group_splits,
)
from coverlake.operators.conform import CLIENT, GROUP_KEY
from coverlake.operators.flags import SECURED
from coverlake.operators.running import slice_by_order
from coverlake.operators.sharing import share_equally
from coverlake.operators.skew import MIN_ROWS_SETTING, find_hot_keys
from tests.support import NO_COALESCE_CONF, nulls_first, collect_sorted_rows, settings

SCHEMA = "client_group string, client_number int, client_secured_ind boolean, amount_eur double"

# Each row is (group, client, secured flag, amount, expected secured amount), in thousands of euros.
EXAMPLES = {
    "within the cap": [
        ("A", 1, True, 100, 100),
        ("A", 2, False, 200, 0),
        ("A", 3, True, 300, 300),
    ],
    "beyond the cap": [
        ("A", 1, True, 300, 300),
        ("A", 2, True, 300, 200),
        ("A", 3, True, 100, 0),
    ],
    "a cap per group": [
        *[("A", 1, True, 250, 250), ("A", 2, False, 100, 0), ("A", 3, True, 400, 250)],
        *[("B", 1, True, 600, 500), ("B", 2, False, 50, 0)],
    ],
    "unknown flag": [("A", 1, None, 400, 0), ("A", 2, True, 400, 400)],
    "exactly the cap": [("A", 1, True, 500, 500), ("A", 2, True, 1, 0)],
    "repeated client": [
        ("A", 1, True, 100, 100),
        ("A", 2, True, 300, 400),
        ("A", 2, True, 300, 0),
    ],
    "no amount at first": [("A", 1, True, None, 0), ("A", 2, True, 600, 500)],
    "no amount later": [
        ("A", 1, True, 10, 10),
        ("A", 2, True, None, None),
        ("A", 3, True, 5, 5),
    ],
    "reopened cap": [
        ("A", 1, True, 600, 500),
        ("A", 2, True, -200, -200),
        ("A", 3, True, 50, 50),
    ],
    "no client number": [("A", None, True, 400, 400), ("A", -1, True, 400, 100)],
    "no group": [(None, 1, True, 400, 400), (None, 2, True, 200, 100)],
}

FORCE_SPLIT_CONF = {MIN_ROWS_SETTING: "10"}


def euros(thousands):
    return None if thousands is None else thousands * 1000.0


@pytest.mark.parametrize("example", EXAMPLES)
def test_allocation_matches_worked_examples(spark, example):
    expected = [(*row[:3], *map(euros, row[3:])) for row in EXAMPLES[example]]
    enriched_df = spark.createDataFrame([row[:4] for row in expected], SCHEMA)
    allocated_df = allocate_cap(enriched_df, ["amount_eur"])
    assert Counter(collect_sorted_rows(allocated_df)) == Counter(expected)


def reference_allocation(rows, cap):
    allocated = [(*row, 0.0) for row in rows if not row[2]]
    secured_rows = sorted((row for row in rows if row[2]), key=nulls_first)
    for _, group_rows in groupby(secured_rows, key=lambda row: row[0]):
        running_total = None
        for _, client_rows in groupby(group_rows, key=lambda row: row[1]):
            client_rows, remaining_cap = list(client_rows), max(
                0.0, cap - (running_total or 0)
            )
            amounts = [row[3] for row in client_rows if row[3] is not None]
            running_total = (
                (running_total or 0) + sum(amounts) if amounts else running_total
            )
            for index, row in enumerate(client_rows):
                capped_amount = remaining_cap if index == 0 else 0.0
                secured_amount = (
                    0.0
                    if running_total is None
                    else row[3] if running_total <= cap else capped_amount
                )
                allocated.append((*row, secured_amount))
    return allocated


def make_random_portfolio(seed, hot_clients):
    """Generate random rows, half in one hot group whose running total repeatedly crosses a cap of 10."""
    rng = random.Random(seed)
    flags = [True] * 5 + [False, None]
    amounts = [None, *map(float, range(-6, 7))]
    hot_keys = [("hot", rng.choice(hot_clients)) for _ in range(600)]
    other_keys = [
        (rng.choice([*"abcdefghijklmnop", None]), rng.randrange(20)) for _ in range(600)
    ]
    return [
        (*key, rng.choice(flags), rng.choice(amounts)) for key in hot_keys + other_keys
    ]


@pytest.mark.parametrize(
    "hot_clients, hot_levels",
    [
        pytest.param(range(-(2**31), 2**31, 10**7), 1, id="scattered"),
        pytest.param(range(0, 70_000, 300), 2, id="in one wide range"),
        pytest.param(range(200, 400), 3, id="consecutive"),
        pytest.param(
            [None, 5, 300, 70_000] * 40 + [*range(0, 10**5, 999)], 4, id="few"
        ),
    ],
)
def test_split_groups_match_reference_allocation(spark, hot_clients, hot_levels):
    rows = make_random_portfolio(5, hot_clients)
    enriched_df = spark.createDataFrame(rows, SCHEMA)
    with settings(spark, FORCE_SPLIT_CONF):
        splits = plan_group_splits(enriched_df)
    assert sum(map(bool, splits.hot)) == hot_levels
    allocated_df = allocate_cap(enriched_df, ["amount_eur"], 10, splits)
    assert Counter(collect_sorted_rows(allocated_df)) == Counter(
        reference_allocation(rows, 10)
    )


def test_remaining_cap_is_allocated_to_only_one_duplicate(spark):
    rows = [("A", 1, True, 100_000.0)] + [("A", 2, True, 9_000.0)] * 500
    with settings(spark, FORCE_SPLIT_CONF):
        allocated_df = allocate_cap(spark.createDataFrame(rows, SCHEMA), ["amount_eur"])
    assert Counter(row[4] for row in collect_sorted_rows(allocated_df)) == {
        100_000: 1,
        400_000: 1,
        0: 499,
    }


def make_skewed_portfolio(spark, hot_client):
    """Build a DataFrame with a third of its rows in one group, all duplicates if `hot_client` is true."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(60_000, numPartitions=8).select(
        F.when(is_hot, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("client_group"),
        F.when(is_hot & F.lit(hot_client), 7)
        .otherwise(F.col("id"))
        .cast("int")
        .alias(CLIENT),
        F.lit(True).alias(SECURED),
        F.lit(30.0).alias("amount_eur"),
    )


@pytest.mark.parametrize("hot_client", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_hot_group_is_spread_across_partitions(spark, hot_client, strict):
    portfolio_df = make_skewed_portfolio(spark, hot_client)
    with settings(spark, FORCE_SPLIT_CONF | NO_COALESCE_CONF):
        if strict:
            sliced = slice_by_order(
                portfolio_df,
                find_hot_keys(portfolio_df, GROUP_KEY),
                GROUP_KEY,
                [CLIENT],
            )
            allocated_df = allocate_cap_by_row(
                sliced, F.col("amount_eur"), GROUP_KEY, [CLIENT]
            )
        else:
            allocated_df = allocate_cap(portfolio_df, ["amount_eur"])
        result_pdf = (
            allocated_df.select("*", F.spark_partition_id().alias("task"))
            .toArrow()
            .to_pandas()
        )
    hot_rows = result_pdf[result_pdf["client_group"] == "hot"]
    assert hot_rows["secured_amount"].sum() == CAP_EUR
    assert hot_rows["task"].value_counts(normalize=True).max() < 0.3


def test_equal_shares_match_max_min_fair_allocation(spark):
    rng = random.Random(2)
    claims = [
        (rng.choice("AAAABBC"), client, rng.randint(1, 60)) for client in range(70)
    ]
    claims_df = spark.createDataFrame(
        claims, "client_group string, client_number int, claim int"
    )
    with settings(spark, FORCE_SPLIT_CONF):
        allocated_df = share_equally(
            claims_df.withColumn("claim", to_exact("claim")), cap=500
        )

    expected = {}
    for group in "ABC":
        pending, remaining_cap = {
            client: claim for name, client, claim in claims if name == group
        }, 500
        while fully_covered := [
            c for c, claim in pending.items() if claim * len(pending) <= remaining_cap
        ]:
            expected.update({client: pending[client] for client in fully_covered})
            remaining_cap -= sum(map(pending.pop, fully_covered))
        expected.update({client: remaining_cap / len(pending) for client in pending})
    assert dict(
        collect_sorted_rows(allocated_df.select(CLIENT, "secured_amount"))
    ) == pytest.approx(expected)
