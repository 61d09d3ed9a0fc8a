"""Tests for the contents and scan cost of the refresh report, using synthetic data."""

from datetime import date

import pytest

from coverlake.operators.skew import MIN_ROWS_SETTING
from coverlake.plans.book import Book
from coverlake.plans.bronze import link_bronze
from coverlake.plans.silver import (
    SILVER_TABLE,
    STAGES,
    count_stages,
    publish_silver,
    refresh_silver,
    replace_silver,
)
from coverlake.sources.export import export_csv
from tests.support import (
    NO_BROADCAST_CONF,
    flag_row,
    lose_storage,
    add_row_numbers,
    raw_row,
    count_scanned_rows,
    settings,
    write_tables,
)

USD = {"currency": "USD", "exchange_rate": 0.5, "snapshot_date": date(2024, 3, 4)}
TABLES = {
    "source1": add_row_numbers(
        [raw_row(1, 10, currency="USD"), raw_row(None, None), {}]
    ),
    "source2": [raw_row(2, 20, client_since="2020-01-011")] * 2,
    "exchange_rates": add_row_numbers([USD, USD]),
    "secured_flags": [
        flag_row(1, "Y"),
        flag_row(1, "N"),
        flag_row(2, "Y"),
        flag_row(2, "Y"),
    ],
}


def test_failed_refresh_skips_report_scans(spark, tmp_path):
    warehouse = link_bronze(spark, write_tables(tmp_path, **TABLES))

    def run_failing_refresh():
        with pytest.raises(OSError):
            refresh_silver(warehouse, warehouse.folder("export"), export=lose_storage)

    expected_scanned_rows = count_scanned_rows(spark, lambda: publish_silver(warehouse))
    assert count_scanned_rows(spark, run_failing_refresh) == expected_scanned_rows


def test_published_table_is_scanned_only_for_export(spark, tmp_path):
    warehouse = link_bronze(spark, write_tables(tmp_path, **TABLES))
    export_dir = warehouse.folder("export")

    def run_steps_separately():
        book = Book.from_bronze(warehouse)
        export_csv(replace_silver(warehouse, book.silver()), export_dir)
        count_stages(book).collect()

    expected_scanned_rows = count_scanned_rows(spark, run_steps_separately)
    assert (
        count_scanned_rows(spark, lambda: refresh_silver(warehouse, export_dir))
        == expected_scanned_rows
    )


@pytest.mark.parametrize("changes", [{}, NO_BROADCAST_CONF | {MIN_ROWS_SETTING: "1"}])
@pytest.mark.parametrize(
    "tables, rows, malformed", [(TABLES, [3, 2, 5, 6, 8, 8], 2), ({}, [0] * 6, 0)]
)
def test_report_counts_for_malformed_and_empty_input(
    spark, tmp_path, changes, tables, rows, malformed
):
    warehouse = link_bronze(spark, write_tables(tmp_path, **tables))
    with settings(spark, changes):
        report = refresh_silver(warehouse, warehouse.folder("export"))
    assert report.rows == dict(zip(STAGES, rows))
    assert report.malformed_dates == {"source1": 0, "source2": malformed}
    assert warehouse.read(SILVER_TABLE).count() == rows[-1]
