"""Tests for sketches, sampling and record matching against exact counts and ground truth."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlake.operators.statistics import stratified_sample
from coverlake.plans import estimates
from coverlake.plans.matching import recover_lost_client_numbers
from coverlake.plans.quality import audit_sample
from coverlake.sources.tables import SCHEMAS, table_path
from coverlake.specs import expand_sql
from tests.support import (
    raw_row,
    read_tables,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exactly(query, data_dir):
    return collect_sorted_rows(
        run_sql(expand_sql(f"WITH $positions, $lookups, $enriched {query}"), data_dir)
    )


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset whose group, client and amount cardinalities exceed every sketch's capacity."""
    folder = write_tables(tmp_path_factory.mktemp("crowded"), leave_out=["source1"])
    row_id = F.col("id")
    column_exprs = {
        **{name: F.lit(value) for name, value in raw_row(1, 1).items()},
        "row_id": row_id,
        "client_number": row_id,
        "client_amount": F.pmod(F.hash(row_id), F.lit(10**7)),
        "client_group": F.when(row_id % 2 == 0, row_id).otherwise(
            -F.floor(20 * F.log(row_id))
        ),
    }
    columns = [
        column_exprs[name].cast(dtype).alias(name)
        for name, dtype in SCHEMAS["source1"].items()
    ]
    spark.range(400_000).select(columns).write.parquet(table_path(folder, "source1"))
    return folder


@pytest.fixture(params=["medium_dir", "awkward_dir", "crowded_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_clients_is_within_five_percent(spark, sketched_dir):
    expected = exactly(
        """
        SELECT period.kind, period.first_day, count(*), count(DISTINCT client_number)
        FROM all_positions, (VALUES
            ('day', snapshot_date),
            ('month', date_trunc('month', snapshot_date)::DATE),
            ('all', NULL)) AS period (kind, first_day)
        WHERE client_number IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY ALL
        """,
        sketched_dir,
    )
    estimated = collect_sorted_rows(
        estimates.approx_distinct_clients(spark, sketched_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(estimated, expected):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantile_rank_error_is_within_tolerance(spark, sketched_dir):
    amounts_by_size = defaultdict(list)
    for size, amount in exactly(
        "SELECT enterprise_size, amount_eur FROM priced WHERE amount_eur IS NOT NULL",
        sketched_dir,
    ):
        amounts_by_size[size].append(amount)
    estimated = collect_sorted_rows(
        estimates.approx_exposure_quantiles(spark, sketched_dir)
    )
    assert [row[:2] for row in estimated] == list(
        product(amounts_by_size, estimates.PERCENTILES)
    )
    for size, percentile, count, quantile in estimated:
        amounts = np.array(amounts_by_size[size])
        ranks = np.arange((amounts < quantile).sum(), (amounts <= quantile).sum()) + 1
        assert count == len(amounts)
        assert abs(ranks - count * percentile / 100).min() <= count / 1000 + 1


def test_approx_heavy_groups_finds_all_heavy_hitters(spark, sketched_dir):
    group_sizes = dict(
        exactly(
            "SELECT client_group, count(*) FROM positions WHERE client_group NOTNULL GROUP BY ALL",
            sketched_dir,
        )
    )
    expected_total = sum(group_sizes.values())
    estimated = collect_sorted_rows(estimates.approx_heavy_groups(spark, sketched_dir))
    heavy_hitters = {
        group for group, size in group_sizes.items() if size >= 0.005 * expected_total
    }
    assert heavy_hitters and heavy_hitters <= {group for group, _, _ in estimated}
    for group, estimate, total_rows in estimated:
        assert total_rows == expected_total
        assert group_sizes[group] >= 0.003 * expected_total
        assert abs(estimate - group_sizes[group]) <= 0.002 * expected_total


def test_audit_sample_takes_one_percent_of_each_stratum(spark, data_dir):
    population = exactly(
        "SELECT row_id, original_currency, enterprise_size FROM positions WHERE origin = 'source1'",
        data_dir,
    )
    sizes = Counter(row[1:] for row in population)
    sample = collect_sorted_rows(audit_sample(spark, data_dir))
    quotas = {stratum: math.ceil(size / 100) for stratum, size in sizes.items()}
    assert len(set(sample)) == len(sample)
    assert {row[:3] for row in sample} <= set(population)
    assert Counter(row[1:3] for row in sample) == quotas
    assert all(
        row[3:] == (sizes[row[1:3]], sizes[row[1:3]] / quotas[row[1:3]])
        for row in sample
    )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    population_df = spark.range(30_000).withColumn("stratum", F.lit("only"))

    def sample_ids(df, seed):
        return [
            row[0]
            for row in collect_sorted_rows(
                stratified_sample(df, ["stratum"], "id", 100, seed)
            )
        ]

    sample = sample_ids(population_df, seed=1)
    assert 0.4 <= np.mean(np.array(sample) < 15_000) <= 0.6
    assert (
        sample_ids(
            population_df.repartition(5).sortWithinPartitions(F.desc("id")), seed=1
        )
        == sample
    )
    assert sample_ids(population_df, seed=2) != sample


def test_recovers_masked_client_numbers(spark, medium_dir, tmp_path):
    recoverable_rows = exactly(
        """
        SELECT row_id, client_number FROM all_positions WHERE client_number > 0
        QUALIFY origin = 'source1' AND count(*) OVER (PARTITION BY client_number) > 1
            AND row_number() OVER (PARTITION BY client_number, origin ORDER BY row_id) = 1
        """,
        medium_dir,
    )
    ground_truth = dict(random.Random(1).sample(recoverable_rows, 400))
    tables = read_tables(medium_dir)
    # Null out or corrupt known client numbers so matches can be checked against ground truth.
    for row in tables["source1"]:
        if row["row_id"] in ground_truth:
            client_number = ground_truth[row["row_id"]]
            row["client_number"] = [None, "n/a", "0", f"C-{client_number}"][
                client_number % 4
            ]

    proposals_df = recover_lost_client_numbers(spark, write_tables(tmp_path, **tables))
    matches = (
        proposals_df.filter("origin = 'source1'")
        .filter(F.col("row_id").isin(*ground_truth))
        .collect()
    )
    is_correct = np.array(
        [row.proposed_client_number == ground_truth[row.row_id] for row in matches]
    )
    is_confident = np.array([(row.confidence or 0) > 0.9 for row in matches])
    assert len(matches) == len(ground_truth)
    assert is_correct.mean() >= 0.9
    assert is_correct[is_confident].mean() >= 0.99
