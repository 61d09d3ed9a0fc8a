"""Tests that streaming output is unaffected by micro-batch boundaries or replay after a crash."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.jobs import discover_jobs
from coverlake.operators.conform import CLIENT, SOURCE1_MAPPING, conform
from coverlake.operators.latest import ARRIVAL_ORDER, RECENCY_ORDER
from coverlake.sources.scratch import materialize
from coverlake.sources.tables import SOURCE1_STRING_COLUMNS
from coverlake.sources.warehouse import Warehouse
from coverlake.specs import all_specs
from coverlake.streaming import feeds, grants, ingest, matches
from coverlake.streaming.exposure import GroupExposure
from coverlake.streaming.feeds import CHANGE_FEED, DAILY_FEED
from coverlake.streaming.matches import MATCH_SCHEMA, MATCHES_TABLE
from coverlake.streaming.sinks import drain
from tests.support import (
    assert_same_rows,
    lose_storage,
    add_row_numbers,
    raw_row,
    read_tables,
    reopened,
    collect_sorted_rows,
    run_sql,
    settings,
    count_shuffled_rows,
    make_input_df,
    write_rows,
)

JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
SPECS = all_specs()


def drain_with_a_crash(job):
    """Run a job, delete its last checkpoint commit to simulate a crash, then restart it."""
    query = job.trigger(availableNow=True).start()
    query.awaitTermination()
    checkpoint_dir = (
        query._jsq.streamingQuery().resolvedCheckpointRoot().removeprefix("file:")
    )
    batch_id = query.lastProgress.batchId
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        Path(checkpoint_dir, "commits", filename).unlink()
    drain(job)


@pytest.fixture(scope="module")
def results_after_crashes(spark, awkward_dir):
    def run_job(job):
        return job(spark, awkward_dir, deliveries=3).toArrow()

    with pytest.MonkeyPatch.context() as patcher, ThreadPoolExecutor(len(JOBS)) as pool:
        for module in (feeds, ingest, matches):
            patcher.setattr(module, "drain", drain_with_a_crash)
        return {name: pool.submit(run_job, job) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", sorted(JOBS.keys() & SPECS.keys()))
def test_batch_replay_is_idempotent(name, results_after_crashes, awkward_dir):
    assert_same_rows(
        results_after_crashes[name].result(), run_sql(SPECS[name], awkward_dir)
    )


def test_deduplication_emits_each_distinct_row_once(results_after_crashes, awkward_dir):
    input_rows = collect_sorted_rows(
        run_sql("SELECT * EXCLUDE (received_at) FROM source1_daily", awkward_dir)
    )
    output_rows = collect_sorted_rows(
        results_after_crashes["stream_drop_resent_rows"].result()
    )
    assert set(output_rows) < set(input_rows)
    assert Counter(row[1:] for row in output_rows) == Counter(
        {row[1:] for row in input_rows}
    )


def test_client_group_change_is_applied_once_after_partial_write(
    spark, warehouse, monkeypatch
):
    def make_batch(*rows):
        positions_df = conform(
            make_input_df(spark, DAILY_FEED, rows), SOURCE1_MAPPING, ARRIVAL_ORDER
        )
        amount = F.col("original_amount").alias("amount_eur")
        return positions_df.select(CLIENT, *RECENCY_ORDER, "client_group", amount)

    initial_rows = add_row_numbers(
        [raw_row(1, 10), raw_row(2, None, snapshot_date="2024-03-01")]
    )
    group_change = raw_row(
        1, 15, row_id=2, client_group="B", snapshot_date="2024-03-05"
    )
    GroupExposure(warehouse).apply(make_batch(*initial_rows), 0)
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        failing_exposure = GroupExposure(warehouse)
        patcher.setattr(failing_exposure._holdings, "put", lose_storage)
        failing_exposure.apply(make_batch(group_change), 1)

    restarted_exposure = GroupExposure(reopened(warehouse))
    restarted_exposure.apply(make_batch(group_change), 1)
    assert collect_sorted_rows(restarted_exposure.read()) == [
        ("A", 1, 1, None, date(2024, 3, 1)),
        ("B", 1, 0, 15, date(2024, 3, 5)),
    ]


def make_skewed_batch(spark, start, stop):
    """Build a single-day batch valid for every handler, with a third of its rows in one group."""
    row_id = F.col("id")
    is_change = F.col("id") % 2 == 1
    received_at = F.lit("2024-03-04 06:00").cast("timestamp_ntz")
    return spark.range(start, stop, numPartitions=1).select(
        row_id.alias("row_id"),
        (row_id / 2).cast("int").alias(CLIENT),
        F.when(row_id % 3 > 0, row_id.cast("string"))
        .otherwise("big")
        .alias("client_group"),
        F.lit(date(2024, 3, 4)).alias("snapshot_date"),
        F.lit(1.5).alias("amount_eur"),
        received_at.alias("received_at"),
        F.when(is_change, received_at + timedelta(hours=1))
        .otherwise(received_at)
        .alias("event_time"),
        F.when(is_change, row_id).alias("change_id"),
        F.lit("U").alias("change_type"),
    )


def drop_copies(warehouse, rows, batch_id):
    string_columns = {
        name: F.col("row_id").cast("string") for name in SOURCE1_STRING_COLUMNS
    }
    raw_df = rows.withColumns(string_columns | {"snapshot_date": F.lit("2024-03-04")})
    ingest.pass_first_copies(ingest.deduplicated_log(warehouse), raw_df, batch_id)


def grant(warehouse, rows, batch_id):
    grants.serve_claims(grants.grant_log(warehouse), rows, batch_id)


def match(warehouse, rows, batch_id):
    matches.match_batch(warehouse, rows.select(*matches.EVENT_SCHEMA), batch_id)


def track(warehouse, rows, batch_id):
    GroupExposure(warehouse).apply(rows, batch_id)


@pytest.mark.parametrize("handle", [drop_copies, grant, match, track])
def test_small_batch_shuffle_does_not_grow_with_history(spark, handle):
    def measure_shuffle(history_size):
        warehouse = Warehouse.scratch(spark)
        handle(warehouse, materialize(make_skewed_batch(spark, 0, history_size)), 0)
        batch_df = materialize(
            make_skewed_batch(spark, history_size - 30, history_size + 30)
        )
        return count_shuffled_rows(spark, lambda: handle(warehouse, batch_df, 1))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with ThreadPoolExecutor() as pool:
            short_history_shuffle, long_history_shuffle = pool.map(
                measure_shuffle, [60, 60_000]
            )
    assert 0 < long_history_shuffle <= 1.1 * short_history_shuffle


def test_log_read_prunes_partitions_by_day(spark, warehouse):
    log = grants.grant_log(warehouse)
    grant_columns = {
        "snapshot_date": F.date_from_unix_date("row_id"),
        "secured_amount": F.lit(0),
    }
    log.write(make_skewed_batch(spark, 0, 3).withColumns(grant_columns), 0)
    scan = (
        log.read_days([1])._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert scan.selectedPartitions().totalNumberOfFiles() == 1


@pytest.mark.parametrize(
    "order", [(DAILY_FEED, CHANGE_FEED), (CHANGE_FEED, DAILY_FEED)]
)
def test_matches_are_independent_of_feed_arrival_order(
    command, query, awkward_dir, tmp_path, order
):
    tables = read_tables(awkward_dir)
    for feed in order:
        (tmp_path / feed).mkdir()
    for feed in order:
        write_rows(tmp_path / feed / "all.parquet", feed, tables[feed])
        command("match-changes", tmp_path / DAILY_FEED, tmp_path / CHANGE_FEED)
    expected = collect_sorted_rows(
        run_sql(SPECS["stream_flag_change_matches"], awkward_dir)
    )
    assert (
        expected
        and query(f"SELECT {', '.join(MATCH_SCHEMA)} FROM {MATCHES_TABLE}") == expected
    )


def test_processing_time_trigger_ingests_new_files(
    command, query, tmp_path, monkeypatch
):
    def process_two_files_and_stop(streaming_query):
        for i in range(2):
            rows = add_row_numbers([raw_row(i, 10)], start=i)
            Path(write_rows(tmp_path / "sent", DAILY_FEED, rows)).rename(
                landing_dir / f"part{i}"
            )
            # The first call can return on a directory listing that started before the file arrived.
            streaming_query.processAllAvailable()
            streaming_query.processAllAvailable()
        streaming_query.stop()

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    monkeypatch.setattr(StreamingQuery, "awaitTermination", process_two_files_and_stop)
    command("stream", landing_dir, "--job", "snapshot-totals", "--every", "1 second")
    assert query("SELECT on_time_rows, on_time_total FROM live.snapshot_totals") == [
        (2, 20)
    ]
