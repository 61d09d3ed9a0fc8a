"""Tests for incremental table updates with late data, replayed batches and failed runs."""

from datetime import datetime

import pytest

from coverlake.plans.book import Book
from coverlake.plans.maintenance import DailySilver
from coverlake.sources.warehouse import Warehouse
from tests.support import (
    flag_row,
    lose_storage,
    add_row_numbers,
    raw_row,
    reopened,
    collect_sorted_rows,
    make_input_df,
    write_rows,
    write_tables,
)

MONDAY, TUESDAY = "2024-03-04", "2024-03-05"


def change(change_id, client_number, change_type, indicator, day):
    changed_at = datetime(2024, 3, day)
    return flag_row(client_number, indicator) | dict(
        change_id=change_id, change_type=change_type, changed_at=changed_at
    )


def test_merge_positions_upserts_and_ignores_stale_records(command, query, tmp_path):
    initial_rows = add_row_numbers(
        [raw_row(1, 10), raw_row(2, 20), raw_row(3, 30)], start=100
    )
    first_batch = add_row_numbers(
        [raw_row(1, 11), raw_row(2, None, snapshot_date=TUESDAY), raw_row(4, 40)]
    )
    late_batch = add_row_numbers(
        [raw_row(2, 22, received_at=datetime(2024, 3, 9))], start=3
    )
    command(
        "merge-positions",
        "--start",
        write_rows(tmp_path / "extract", "source1", initial_rows),
    )
    for run, batch in enumerate([first_batch, late_batch, first_batch]):
        command(
            "merge-positions",
            write_rows(tmp_path / f"run{run}", "source1_daily", batch),
        )
    assert query(
        "SELECT client_number, origin, original_amount FROM silver.current_positions"
    ) == [
        (1, "source1_daily", 11),
        (2, "source1_daily", None),
        (3, "source1", 30),
        (4, "source1_daily", 40),
    ]


def test_late_update_does_not_restore_deleted_flag(command, query, tmp_path):
    initial_rows = [
        flag_row(1, "Y"),
        flag_row(2, "Y"),
        flag_row(2, "N"),
        flag_row(3, "Y"),
        flag_row(3, "N"),
    ]
    first_batch = [change(1, 1, "D", None, day=5), change(2, 2, "U", "N", day=5)]
    late_batch = [change(3, 1, "U", "Y", day=4), change(4, 4, "U", None, day=4)]
    command(
        "merge-flags",
        "--start",
        write_rows(tmp_path / "listing", "secured_flags", initial_rows),
    )
    for run, batch in enumerate([first_batch, late_batch, late_batch]):
        command(
            "merge-flags", write_rows(tmp_path / f"run{run}", "flag_changes", batch)
        )
    merged_rows = query("SELECT * FROM silver.secured_flags")
    assert merged_rows == [(2, "N", 2), (3, "N", None), (3, "Y", None), (4, None, 4)]


@pytest.fixture
def lookups(spark, tmp_path):
    flag_rows = [flag_row(1, "Y"), flag_row(2, "Y")]
    return Book.from_folder(
        spark, write_tables(tmp_path / "lookups", secured_flags=flag_rows)
    )


FEED = add_row_numbers(
    [
        raw_row(2, 400_000),
        raw_row(2, 400_000, snapshot_date=TUESDAY),
        raw_row(1, 300_000),
    ]
)
DAILY_COVER = [(MONDAY, 1, 300_000), (MONDAY, 2, 200_000), (TUESDAY, 2, 400_000)]


def catch_up(warehouse, lookups, feed_rows):
    """Run an incremental load as if in a new application; return secured amounts and data files."""
    table = DailySilver(reopened(warehouse), lookups)
    table.catch_up(make_input_df(warehouse.spark, "source1_daily", feed_rows))
    stored_df = table.read().selectExpr(
        "string(snapshot_date)", "client_number", "secured_amount"
    )
    return collect_sorted_rows(stored_df), set(stored_df.inputFiles())


def test_late_row_rebuilds_only_its_date_partition(warehouse, lookups):
    _, files_before = catch_up(warehouse, lookups, FEED[:2])
    secured_rows, files_after = catch_up(warehouse, lookups, FEED)
    assert secured_rows == DAILY_COVER
    assert {TUESDAY in path for path in files_before & files_after} == {True}
    assert catch_up(warehouse, lookups, FEED) == (secured_rows, files_after)


def test_batch_is_reprocessed_after_failure_to_save_progress(
    warehouse, lookups, monkeypatch
):
    catch_up(warehouse, lookups, FEED[:2])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "replace", lose_storage)
        catch_up(warehouse, lookups, FEED)
    assert catch_up(warehouse, lookups, FEED)[0] == DAILY_COVER


def test_daily_commands_use_bronze_lookup_tables(
    command, query, warehouse, lookups, tmp_path
):
    for table_name in ("exchange_rates", "secured_flags"):
        warehouse.replace(f"bronze.{table_name}", lookups.table(table_name))
    write_rows(tmp_path / "feed" / "rows.parquet", "source1_daily", FEED)
    command("catch-up", tmp_path / "feed")
    command("stream", tmp_path / "feed", "--job", "grant-caps")
    monday_sql = "SELECT client_number, secured_amount FROM {} WHERE snapshot_date = '2024-03-04'"
    assert query(monday_sql.format("silver.daily_positions")) == [
        (1, 300_000),
        (2, 200_000),
    ]
    assert query(monday_sql.format("live.cap_grants")) == [(1, 100_000), (2, 400_000)]
