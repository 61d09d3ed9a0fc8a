"""Test helpers for building input tables and comparing results."""

import math
import uuid
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from coverlake.operators.joins import BROADCAST_SETTING
from coverlake.sources.tables import SCHEMAS, as_ddl, table_path
from coverlake.sources.warehouse import Warehouse

# Disable AQE partition coalescing so small inputs spread across tasks like large ones.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path, table_name, rows):
    """Write a list of dicts to a single Parquet file using the named input table's schema."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(folder, leave_out=(), **tables):
    """Write input tables not in `leave_out` from lists of dicts. Tables default to empty, values to null."""
    for name in SCHEMAS.keys() - set(leave_out):
        write_rows(table_path(folder, name), name, tables.get(name, []))
    return str(folder)


def read_tables(data_dir):
    """Read all input tables in a directory as lists of dicts, keyed by table name."""
    return {
        name: pq.read_table(table_path(data_dir, name)).to_pylist() for name in SCHEMAS
    }


def raw_row(client, amount, **overrides):
    """Build a raw row from the given values, with defaults that are valid for all three feeds."""
    return {
        "data_source": "Source1",
        "source_system": "Source2",
        "client_group": "A",
        "client_number": None if client is None else str(client),
        "client_amount": None if amount is None else str(amount),
        "currency": "EUR",
        "number_of_employees": "10",
        "client_location": "NL",
        "client_since": "2020-01-01",
        "eligible_for_discount": "Yes",
        "has_loan": "No",
        "snapshot_date": "2024-03-04",
        "received_at": datetime(2024, 3, 5, 6),
        **overrides,
    }


def flag_row(client, indicator):
    """Build a row for the secured indicator lookup table."""
    return {"client_number": str(client), "client_secured_ind": indicator}


def add_row_numbers(rows, column="row_id", start=0):
    """Return copies of the rows with a sequential row number added."""
    return [{**row, column: row_number} for row_number, row in enumerate(rows, start)]


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from a list of dicts using the named input table's schema."""
    values = [tuple(row.get(column) for column in SCHEMAS[table_name]) for row in rows]
    return spark.createDataFrame(values, as_ddl(SCHEMAS[table_name]))


def reopened(warehouse):
    """Simulate an application restart by reopening the warehouse directories with an empty catalog."""
    return Warehouse(warehouse.spark, warehouse.root, f"later{uuid.uuid4().hex}_")


def lose_storage(*arguments):
    """Raise OSError to simulate a failed write."""
    raise OSError("made-up loss of storage")


def run_sql(query, data_dir):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(query).arrow())


def nulls_first(row):
    """Return a row sort key that orders nulls first and rounds floats to four decimal places."""
    rounded = (round(value, 4) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=nulls_first
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def count_shuffled_rows(spark, action):
    """Run an action and return the number of shuffle records its jobs write."""
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteRecords())


def count_scanned_rows(spark, action):
    """Run an action and return the number of rows its jobs read from files."""
    return _sum_stage_metric(spark, action, lambda stage: stage.inputRecords())


def count_written_rows(spark, action):
    """Run an action and return the number of rows its jobs write to files."""
    return _sum_stage_metric(spark, action, lambda stage: stage.outputRecords())


def _sum_stage_metric(spark, action, get_metric):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    total = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first; they did no work, so ignore them.
        with suppress(Py4JJavaError):
            total += get_metric(store.lastStageAttempt(stage_id))
    return total


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
