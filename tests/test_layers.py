"""Tests for the gold layer across multiple loads and for daily bronze table compaction."""

import math
import random
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from coverlake.functions.parsing import read_date, read_integer
from coverlake.plans import gold
from coverlake.plans.book import Book
from coverlake.plans.compaction import DailyBronze, compact_daily_bronze
from coverlake.plans.silver import SILVER_TABLE, replace_silver
from coverlake.sources.warehouse import Warehouse
from coverlake.specs import expand_sql
from tests.support import (
    assert_same_rows,
    flag_row,
    lose_storage,
    add_row_numbers,
    raw_row,
    collect_sorted_rows,
    run_sql,
    make_input_df,
    write_tables,
)


def load_gold(warehouse, folder, **tables):
    book = Book.from_folder(warehouse.spark, write_tables(folder, **tables))
    replace_silver(warehouse, book.silver())
    gold.build_gold(warehouse)
    return collect_sorted_rows(gold.read_gold(warehouse))


def test_gold_merges_sources_and_preserves_surrogate_keys(warehouse, command, tmp_path):
    later_snapshot = {
        "snapshot_date": "2024-03-05",
        "number_of_employees": "7",
        "client_since": None,
    }
    tables = {
        "source1": add_row_numbers(
            [raw_row(1, 10), raw_row(1, 20, client_location="PL")]
        ),
        "source2": [
            raw_row(1, 5, client_group=None, **later_snapshot),
            raw_row(None, None),
        ],
        "secured_flags": [flag_row(1, "Y")],
    }
    first_load = load_gold(warehouse, tmp_path / "first", **tables)
    client_attributes = ("PL", 7, date(2020, 1, 1), "N", "Y")
    assert {row[2:] for row in first_load} == {
        ("A", 1, date(2024, 3, 4), *client_attributes, 2, 30, 30),
        (None, 1, date(2024, 3, 5), *client_attributes, 1, 5, 5),
        ("A", None, date(2024, 3, 4), *[None] * 5, 1, None, 0),
    }

    tables["source2"].insert(0, raw_row(0, 1, client_group="0"))
    second_load = load_gold(warehouse, tmp_path / "second", **tables)
    assert set(first_load) < set(second_load)
    assert [len(set(keys)) for keys in zip(*second_load)][:2] == [3, 3]
    command("build-gold")
    assert collect_sorted_rows(gold.read_gold(warehouse)) == second_load

    facts_df = warehouse.read(gold.FACT_TABLE)
    groups_df = warehouse.read(gold.GROUP_DIMENSION)
    for invalid_df in (
        groups_df.filter("client_group = 'A'"),
        groups_df.union(groups_df),
    ):
        with pytest.raises(gold.MartValidationError):
            gold.require_unique_dimension_match(facts_df, invalid_df, "group_key")
    for invalid_df in (
        facts_df.filter("total_eur > 0"),
        facts_df.withColumn("total_secured", F.lit(8.7)),
    ):
        with pytest.raises(gold.MartValidationError):
            gold.require_reconciled(invalid_df, warehouse.read(SILVER_TABLE))


def test_fact_table_matches_silver_aggregates(spark, awkward_dir):
    reference_sql = expand_sql("""
        WITH $positions, $lookups, $enriched, $silver
        SELECT client_group, client_number, snapshot_date, count(*),
               sum(as_decimal(amount_eur))::DOUBLE, sum(as_decimal(secured_amount))::DOUBLE
        FROM silver GROUP BY ALL
    """)
    facts_df = gold.gold_mart_build(spark, awkward_dir)
    assert_same_rows(
        facts_df.drop("group_key", "client_key", *gold.CLIENT_ATTRIBUTES),
        run_sql(reference_sql, awkward_dir),
    )


TARGET_FILE_ROWS = 20


def files_by_day(table):
    """Return the files for each date after validating file sizes, file counts and client number ranges."""
    clients_by_day = defaultdict(lambda: defaultdict(list))
    columns = (
        read_date(F.col("snapshot_date")),
        "stored_file",
        read_integer(F.col("client_number")),
    )
    for day, file_name, client in collect_sorted_rows(table.read().select(*columns)):
        clients_by_day[day][file_name].append(-math.inf if client is None else client)
    for clients_by_file in clients_by_day.values():
        sizes = list(map(len, clients_by_file.values()))
        assert max(sizes) <= 2 * TARGET_FILE_ROWS and len(sizes) <= math.ceil(
            2 * sum(sizes) / TARGET_FILE_ROWS
        )
        client_ranges = sorted(
            (min(clients), max(clients)) for clients in clients_by_file.values()
        )
        assert all(
            previous[1] <= current[0] for previous, current in pairwise(client_ranges)
        )
    return {
        str(day): set(clients_by_file)
        for day, clients_by_file in clients_by_day.items()
    }


def test_compaction_recovers_from_failure_and_skips_compacted_partitions(
    spark, warehouse, monkeypatch
):
    rng = random.Random(3)
    days = (
        ["2024-03-04"] * 500
        + ["2024-3-5"] * 41
        + ["2024-03-06"] * 9
        + ["soon", None] * 3
    )
    rows = add_row_numbers(
        raw_row(rng.choice([7, None, rng.randrange(99)]), 1, snapshot_date=day)
        for day in days
    )
    table = DailyBronze(warehouse, TARGET_FILE_ROWS)
    for batch_index in range(3):
        table.append(make_input_df(spark, "source1_daily", rows[batch_index::3]))

    def fail_after_partial_rewrite(warehouse, name, compacted_df, *layout_args):
        original_rewrite(
            warehouse, name, compacted_df.filter("row_id % 2 = 0"), *layout_args
        )
        lose_storage()

    original_rewrite = Warehouse.rewrite_partitions
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "rewrite_partitions", fail_after_partial_rewrite)
        table.compact()
    table.compact()
    files_before = files_by_day(table)
    assert collect_sorted_rows(table.read().select("row_id")) == [
        (row["row_id"],) for row in rows
    ]

    late_row = raw_row(5, 1, row_id=len(rows), snapshot_date="2024-03-06")
    table.append(make_input_df(spark, "source1_daily", [late_row]))
    table.compact()
    files_after = files_by_day(table)
    assert {day for day in files_before if files_before[day] != files_after[day]} == {
        "2024-03-06"
    }


def test_compaction_preserves_all_rows(spark, awkward_dir):
    compacted_df = compact_daily_bronze(spark, awkward_dir).drop("stored_file")
    assert_same_rows(compacted_df, run_sql("FROM source1_daily", awkward_dir))
