"""Tests that a single rerun recovers from a failure at any point in a table replacement.

The catalog persists across each failure, as a metastore would.
"""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from coverlake.operators.conform import CLIENT, SOURCE1_MAPPING, conform
from coverlake.operators.latest import ARRIVAL_ORDER, RECENCY_ORDER
from coverlake.plans.bronze import link_bronze
from coverlake.plans.maintenance import (
    RATE_TABLE,
    CurrentFlags,
    CurrentPositions,
    restate_silver,
)
from coverlake.plans.silver import BUSINESS_VIEW, SILVER_TABLE, publish_silver
from coverlake.sources import files
from coverlake.sources.keyed_table import KeyedTable
from coverlake.sources.tables import read_table
from coverlake.sources.warehouse import StaleRowsError, Warehouse
from coverlake.streaming.exposure import GroupExposure
from tests.support import (
    flag_row,
    lose_storage,
    add_row_numbers,
    raw_row,
    collect_sorted_rows,
    write_tables,
)

MONDAY = date(2024, 3, 4)
USD = {"row_id": 0, "currency": "USD", "snapshot_date": MONDAY}
TABLES = {
    "source1": add_row_numbers(
        [raw_row(1, 100, currency="USD"), raw_row(2, 20, client_group="B")]
    ),
    "source1_daily": add_row_numbers(
        [raw_row(1, 10), raw_row(3, 30), raw_row(1, 15, client_group="B")]
    ),
    "exchange_rates": [
        USD | {"exchange_rate": 0.5},
        USD | {"row_id": 1, "currency": "CHF"},
    ],
    "rate_corrections": [USD | {"exchange_rate": 0.25}],
    "secured_flags": [flag_row(1, "Y"), flag_row(2, "Y")],
    "flag_changes": [
        flag_row(1, "N")
        | {"change_id": 1, "change_type": "U", "changed_at": datetime(2024, 3, 5)}
    ],
}


def restating(spark, data_dir):
    warehouse = link_bronze(spark, data_dir)
    warehouse.replace(RATE_TABLE, warehouse.read(RATE_TABLE))
    publish_silver(warehouse)
    yield lambda: restate_silver(
        warehouse, read_table(spark, data_dir, "rate_corrections")
    )
    business_df = spark.table(warehouse.catalog_name(BUSINESS_VIEW))
    assert collect_sorted_rows(business_df.select("ClientNumber", "SecuredAmount")) == [
        (1, 25),
        (2, 20),
    ]
    rates_df = warehouse.read(RATE_TABLE).select("currency", "exchange_rate")
    assert collect_sorted_rows(rates_df) == [("CHF", None), ("USD", 0.25)]


def merging_positions(spark, data_dir):
    table = CurrentPositions(Warehouse.scratch(spark))
    table.start_from(read_table(spark, data_dir, "source1"))
    yield lambda: table.merge(read_table(spark, data_dir, "source1_daily"))
    assert collect_sorted_rows(table.read().select(CLIENT, "original_amount")) == [
        (1, 15),
        (2, 20),
        (3, 30),
    ]


def merging_flags(spark, data_dir):
    table = CurrentFlags(Warehouse.scratch(spark))
    table.start_from(read_table(spark, data_dir, "secured_flags"))
    yield lambda: table.merge(read_table(spark, data_dir, "flag_changes"))
    assert collect_sorted_rows(table.read()) == [(1, "N", 1), (2, "Y", None)]


def folding(spark, data_dir):
    def make_versioned_df(version, *id_range):
        return spark.range(*id_range, numPartitions=1).withColumn(
            "version", F.lit(version)
        )

    schema = {"id": "bigint", "version": "int"}
    table = KeyedTable(Warehouse.scratch(spark), "silver.t", schema, ["id"])
    table.replace(make_versioned_df(1, 0, 3))
    table.upsert(make_versioned_df(2, 1, 3), ["version"])
    yield lambda: table.upsert(make_versioned_df(3, 2, 4), ["version"])
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 2), (2, 3), (3, 3)]


def tracking_exposure(spark, data_dir):
    feed_df = conform(
        read_table(spark, data_dir, "source1_daily"), SOURCE1_MAPPING, ARRIVAL_ORDER
    )
    amount_col = F.col("original_amount").alias("amount_eur")
    positions_df = feed_df.select(CLIENT, *RECENCY_ORDER, "client_group", amount_col)
    exposure = GroupExposure(Warehouse.scratch(spark))
    exposure.apply(positions_df.filter("row_id < 2"), 0)
    yield lambda: exposure.apply(positions_df.filter("row_id = 2"), 1)
    assert collect_sorted_rows(exposure.read()) == [
        ("A", 1, 0, 30, MONDAY),
        ("B", 1, 0, 15, MONDAY),
    ]


# Each scenario sets up its tables, yields the step to interrupt, then verifies the stored data.
INTERRUPTED_WRITES = {
    RATE_TABLE: restating,
    SILVER_TABLE: restating,
    "silver.current_positions_recent": merging_positions,
    "silver.flag_entries_recent": merging_flags,
    "silver.t_base": folding,
    "silver.t_recent": folding,
    "live.group_day_exposure_recent": tracking_exposure,
    "live.client_exposure_recent": tracking_exposure,
}
FAILURE_POINTS = list(
    product(
        INTERRUPTED_WRITES, ["after the write", "after the marker", "within the switch"]
    )
)

planned_stop = ContextVar("planned_stop", default=(None, None))


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("recovery"), **TABLES)
    original_replace = Warehouse.replace
    original_register = Warehouse._register

    def failing_replace(warehouse, table, rows, check=None, options=None):
        should_fail = planned_stop.get() == (table, "after the write")
        return original_replace(
            warehouse, table, rows, lose_storage if should_fail else check, options
        )

    def failing_register(warehouse, table, *args):
        if planned_stop.get() == (table, "within the switch"):
            spark.sql(f"DROP TABLE {warehouse.catalog_name(table)}")
        (lose_storage if planned_stop.get()[0] == table else original_register)(
            warehouse, table, *args
        )

    def fail_and_rerun(failure_point):
        for step in INTERRUPTED_WRITES[failure_point[0]](spark, data_dir):
            token = planned_stop.set(failure_point)
            try:
                with pytest.raises(OSError, match="made-up loss"):
                    step()
            finally:
                planned_stop.reset(token)
            step()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(Warehouse, "replace", failing_replace)
        patch.setattr(Warehouse, "_register", failing_register)
        return {
            failure_point: pool.submit(fail_and_rerun, failure_point)
            for failure_point in FAILURE_POINTS
        }


@pytest.mark.parametrize("stop", FAILURE_POINTS, ids=" ".join)
def test_rerun_after_failure_matches_uninterrupted_run(stop, outcomes):
    outcomes[stop].result()


def test_replace_rejects_overwriting_its_input_files(spark, warehouse):
    stale_df = warehouse.replace("silver.t", spark.range(1))
    warehouse.replace("silver.t", spark.range(2))
    with pytest.raises(StaleRowsError):
        warehouse.replace("silver.t", stale_df)
    assert collect_sorted_rows(warehouse.read("silver.t")) == [(0,), (1,)]


@pytest.mark.parametrize("earlier_runs", range(3))
def test_rerun_recovers_from_truncated_commit_marker(
    spark, warehouse, monkeypatch, earlier_runs
):
    def write_empty_and_fail(spark, path, content):
        original_write_bytes(spark, path, b"")
        lose_storage()

    def add_next_row():
        is_published = warehouse.is_published("silver.t")
        current_df = warehouse.read("silver.t") if is_published else spark.range(0)
        return warehouse.replace(
            "silver.t", current_df.union(spark.range(earlier_runs + 1)).distinct()
        )

    for run in range(earlier_runs):
        warehouse.replace("silver.t", spark.range(run + 1))
    original_write_bytes = files.write_bytes
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_bytes", write_empty_and_fail)
        add_next_row()
    assert collect_sorted_rows(add_next_row()) == list(zip(range(earlier_runs + 1)))
