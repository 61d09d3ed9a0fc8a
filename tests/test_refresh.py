"""End-to-end CLI tests from source files to query results, using synthetic data."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverlake.cli import main
from coverlake.jobs import discover_jobs
from coverlake.plans.book import SILVER_SCHEMA
from coverlake.plans.bronze import BRONZE_SCHEMAS, SchemaMismatchError, load_bronze
from coverlake.plans.controls import missing_rate_report
from coverlake.plans.cover import group_cap_utilisation
from coverlake.plans.silver import publish_silver, refresh_all
from coverlake.sources.export import read_export
from tests.support import collect_sorted_rows, write_rows

SOURCE1 = """\
,DataSource,ClientGroup,ClientNumber,ClientAmount,Currency,Employees,Location,Since,Discount,Date
0,Source1,21,0030,300000,EUR,12,NL,2012-03-045,Yes,2024-03-04
1,Source1,21,6991,80000,EUR,1000,DE,2018-11-30,No,2024-03-04
2,Source1,22,41,1234.56,USD,100,FR,2001-01-01,No,2024-03-04
3,Source1,22,42,700.5,SEK,999,BE,2005-06-07,Yes,2024-03-04
4,Source1,22,43,900,EUR,,NL,2020-02-29,No,2024-03-04
"""
SOURCE2 = {
    "SourceSystem": "Source2",
    "ClientGroup": "21",
    "ClientNumber": "500",
    "ClientAmount": "400000",
    "Currency": "USD",
    "NumberOfEmployees": "250",
    "ClientSince": "1998-12-011",
    "HasLoan": "Yes",
    "SnapshotDate": "2024-03-05",
}
RATES = (
    ",Currency,ExchangeRate,SnapshotDate\n0,USD,0.9,2024-03-04\n1,USD,0.8,2024-03-05\n"
)
FLAGS = "ClientNumber;ClientSecuredInd\r\n30;Y\r\n500;Y\r\n6991;Y\r\n41;Y\r\n42;N\r\n30;Y\r\n"

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
POSITIONS = [
    ("Source1", "21", 30, 300000, "EUR", 12, date(2012, 3, 4), "", "NL", "Y", MONDAY),
    (
        "Source1",
        "21",
        6991,
        80000,
        "EUR",
        1000,
        date(2018, 11, 30),
        "",
        "DE",
        "N",
        MONDAY,
    ),
    ("Source1", "22", 41, 1234.56, "USD", 100, date(2001, 1, 1), "", "FR", "N", MONDAY),
    ("Source1", "22", 42, 700.5, "SEK", 999, date(2005, 6, 7), "", "BE", "Y", MONDAY),
    ("Source1", "22", 43, 900, "EUR", None, date(2020, 2, 29), "", "NL", "N", MONDAY),
    ("Source2", "21", 500, 400000, "USD", 250, date(1998, 12, 1), "Y", "", "", TUESDAY),
]
ENRICHMENTS = [
    (300000, True, "S", 300000),
    (80000, True, "L", 0),
    (1111.1, True, "M", 1111.1),
    (700.5, False, "M", 0),
    (900, None, "L", 0),
    (320000, True, "M", 200000),
]
SILVER = [position + enrichment for position, enrichment in zip(POSITIONS, ENRICHMENTS)]


@pytest.fixture
def delivery(tmp_path):
    paths = {feed: tmp_path / "Delivered Files" / feed for feed in BRONZE_SCHEMAS}
    paths["source2"].mkdir(parents=True)
    source2_table = pa.Table.from_pylist([SOURCE2])
    pq.write_table(source2_table, paths["source2"] / "part-0.parquet")
    pq.write_table(source2_table.slice(1), paths["source2"] / "part-1.parquet")
    (paths["source2"] / "_committed_1").write_text("{}")
    for feed, csv_text in {
        "source1": SOURCE1,
        "exchange_rates": RATES,
        "secured_flags": FLAGS,
    }.items():
        paths[feed].write_bytes(csv_text.encode())
    return {feed: str(path) for feed, path in paths.items()}


def to_cli_options(paths):
    return [f"--{feed.replace('_', '-')}={path}" for feed, path in paths.items()]


def test_refresh_is_idempotent_and_output_is_queryable(
    spark, command, query, delivery, tmp_path
):
    export_dir = tmp_path / "export"
    reports = [
        command("refresh", *to_cli_options(delivery), "--export", export_dir)
        for _ in range(2)
    ]
    assert reports[0] == reports[1]
    assert reports[0].splitlines() == [
        "source1: 5 rows",
        "source2: 1 rows",
        *(
            f"{stage}: 6 rows"
            for stage in ("combined", "after_rates", "after_flags", "after_size")
        ),
        *(
            f"{source}: 1 malformed onboarding dates"
            for source in ("source1", "source2")
        ),
    ]
    assert query("SELECT * FROM silver.positions") == SILVER
    exported_rows = collect_sorted_rows(
        read_export(spark, str(export_dir), SILVER_SCHEMA)
    )
    assert exported_rows == [
        tuple(None if value == "" else value for value in row) for row in SILVER
    ]

    business_view_sql = """
        SELECT max(SecuredAmount) FILTER (WHERE ClientNumber == 6991) AS secured,
               count_if(EnterprizeSize == 'M') AS medium,
               sum(AmountEUR) FILTER (WHERE SourceSystem == 'Source2') AS second_system,
               sum(OriginalAmount) FILTER (WHERE ClientSecuredIND == false) AS unsecured
        FROM silver.Final
    """
    assert query(business_view_sql) == [(0, 3, 320000, 700.5)]


def test_each_refresh_is_visible_to_another_session_without_setup(
    spark, warehouse, delivery
):
    sql_templates = [
        "SELECT SecuredAmount FROM {} WHERE ClientNumber == 6991",
        "SELECT count(*) FROM {} WHERE EnterprizeSize == 'M'",
        "SELECT sum(AmountEUR) FROM {} WHERE SourceSystem == 'Source2'",
        "SELECT sum(OriginalAmount) FROM {} WHERE ClientSecuredIND == false",
    ]
    other_session = spark.newSession()
    view_name = warehouse.catalog_name("silver.Final")
    for cap, expected_secured in [(500_000, 0), (650_000, 30_000)]:
        refresh_all(warehouse, delivery, warehouse.folder("export"), cap)
        results = [
            other_session.sql(template.format(view_name)).first()[0]
            for template in sql_templates
        ]
        assert results == [expected_secured, 3, 320000, 700.5]


def test_silver_has_bloom_filter_on_client_number(warehouse, delivery):
    load_bronze(warehouse, delivery)
    (path,) = publish_silver(warehouse).inputFiles()
    probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe('{}', 'client_number', {})"
    excluded = [
        duckdb.sql(probe_sql.format(path, client)).fetchall() for client in (6991, 77)
    ]
    assert excluded == [[(False,)], [(True,)]]


def test_bronze_and_silver_can_be_built_separately(command, query, delivery, tmp_path):
    assert "bronze.secured_flags: 5 rows" in command(
        "load-bronze", *to_cli_options(delivery)
    )
    assert query("SELECT min(client_number) AS raw FROM bronze.source1") == [("0030",)]
    command("build-silver", "--export", tmp_path / "export", "--strict", "--cap", 1000)
    totals_sql = "SELECT sum(secured_amount) AS secured, count(amount_eur) AS n FROM silver.positions"
    assert query(totals_sql) == [(2000, 5)]


def test_restate_is_idempotent(command, query, delivery, tmp_path):
    halved_rate = {
        "row_id": 1,
        "currency": "USD",
        "exchange_rate": 0.4,
        "snapshot_date": TUESDAY,
    }
    corrections_path = write_rows(
        tmp_path / "corrections", "rate_corrections", [halved_rate]
    )
    command("refresh", *to_cli_options(delivery), "--export", tmp_path / "export")
    for _ in range(2):
        command("restate", corrections_path, "--export", tmp_path / "export")
        secured_by_client = dict(
            query("SELECT client_number, secured_amount FROM silver.positions")
        )
        assert secured_by_client == {
            30: 300000,
            500: 160000,
            6991: 40000,
            41: 1111.1,
            42: 0,
            43: 0,
        }


@pytest.mark.parametrize("fault", [{"ClientNumber": 500}, {"HasLoan": None}])
def test_schema_mismatch_preserves_previous_load(warehouse, delivery, tmp_path, fault):
    load_bronze(warehouse, delivery)
    invalid_row = {
        name: value for name, value in (SOURCE2 | fault).items() if value is not None
    }
    pq.write_table(pa.Table.from_pylist([invalid_row]), tmp_path / "faulty")
    Path(delivery["source1"]).write_text(SOURCE1.splitlines()[0])
    with pytest.raises(SchemaMismatchError, match="source2"):
        load_bronze(warehouse, delivery | {"source2": str(tmp_path / "faulty")})
    assert warehouse.read("bronze.source1").count() == 5


def test_reports_run_on_loaded_warehouse(spark, warehouse, delivery):
    load_bronze(warehouse, delivery)
    utilisation_df = group_cap_utilisation(spark, warehouse.root).select(
        "client_group", "secured_total"
    )
    assert collect_sorted_rows(utilisation_df) == [("21", 500000), ("22", 1111.1)]
    missing_rate_rows = collect_sorted_rows(missing_rate_report(spark, warehouse.root))
    assert missing_rate_rows == [("SEK", MONDAY, "unknown_currency", 1, 700.5)]


def test_check_headers_reports_reordered_columns(spark, tmp_path, capsys):
    (tmp_path / "swapped.csv").write_text("client_secured_ind;client_number\nY;1\n")
    main(["check-headers", str(tmp_path), "--feed", "secured_flags"])
    assert "swapped.csv|reordered" in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, small_dir, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    main(["run", "classify_enterprise_size", small_dir, "--show", "1"])
    assert "enterprise_size" in capsys.readouterr().out
