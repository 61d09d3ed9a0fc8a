"""Tests that each job matches its SQL spec on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coverlake.jobs import discover_jobs
from coverlake.operators.skew import MIN_ROWS_SETTING
from coverlake.specs import all_specs
from tests.support import NO_BROADCAST_CONF, assert_same_rows, run_sql, settings

JOBS = discover_jobs()
SPECS = all_specs()

# Force the large-data code paths on small tables: hot key splitting and shuffle joins.
LARGE_DATA_CONF = {MIN_ROWS_SETTING: "10", **NO_BROADCAST_CONF}

EMPTY_INPUT_ROW_COUNTS = {
    "bronze_load": 26,
    "bronze_schema_check": 26,
    "cap_and_rate_scenarios": 12,
    "column_profile": 19,
    "medium_enterprise_count": 1,
    "publish_silver_for_sql": 15,
    "silver_stage_counts": 6,
    "source2_total_eur": 1,
    "unsecured_total_original": 1,
}


def run_selected(request, spark, data_dir):
    """Run the jobs for the selected tests that use this fixture, concurrently to save time."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def realistic_results(request, spark, small_dir):
    return run_selected(request, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        return run_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected(request, spark, empty_dir)


def assert_follows_spec(job_name, actual, data_dir):
    expected = run_sql(SPECS[job_name], data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_spec_on_realistic_tables(name, realistic_results, small_dir):
    assert_follows_spec(name, realistic_results[name].result(), small_dir)


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_spec_on_edge_case_tables(name, awkward_results, awkward_dir):
    assert_follows_spec(name, awkward_results[name].result(), awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_row_count_on_empty_tables(name, empty_results):
    assert empty_results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
