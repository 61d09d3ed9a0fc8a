"""Match incoming positions with secured status changes that follow them within a day.

A stream-stream join would either drop data behind the watermark or accumulate unbounded state.
Instead, both feeds are written to one event table, and each batch is joined with the relevant time
range of that table. This allows either feed to lag arbitrarily far behind the other.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverlake.concurrency import run_concurrently
from coverlake.operators.batches import (
    split_by_arrival,
    split_into_batches,
    collect_distinct_days,
)
from coverlake.operators.conform import CLIENT
from coverlake.operators.flags import filter_valid_changes, filter_valid_clients
from coverlake.operators.joins import broadcast_if_small, join_null_safe
from coverlake.sources.scratch import materialize
from coverlake.sources.tables import read_table
from coverlake.sources.warehouse import Warehouse
from coverlake.streaming.feeds import (
    CHANGE_FEED,
    DAILY_FEED,
    NUM_DELIVERIES,
    land_delivery,
)
from coverlake.streaming.sinks import (
    BATCH_ID,
    BatchPartitionedTable,
    drain,
    write_foreach_batch,
)

MATCHES_TABLE = "live.flag_change_matches"
EVENTS_TABLE = "live.flag_change_events"
MATCH_WINDOW = timedelta(days=1)

EVENT_SCHEMA = {
    "client_number": "int",
    "event_time": "timestamp_ntz",
    "row_id": "bigint",
    "change_id": "bigint",
    "change_type": "string",
}
MATCH_SCHEMA = {
    "row_id": "bigint",
    "change_id": "bigint",
    "client_number": "int",
    "received_at": "timestamp_ntz",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
}


def match_log(warehouse: Warehouse) -> BatchPartitionedTable:
    """Return the table of matches found so far."""
    return BatchPartitionedTable(warehouse, MATCHES_TABLE, MATCH_SCHEMA)


def _join_within_window(positions: DataFrame, changes: DataFrame) -> DataFrame:
    """Range-join positions to changes. The day join key avoids a cross product for hot clients."""
    event_time = F.col("event_time")
    day = F.col("event_time").cast("date")
    lookback_days = F.explode(F.sequence(F.date_sub(day, MATCH_WINDOW.days), day))
    positions = positions.select(
        "row_id", CLIENT, event_time.alias("received_at"), day.alias("day")
    )
    changes = changes.select(
        "change_id",
        CLIENT,
        "change_type",
        event_time.alias("changed_at"),
        lookback_days.alias("day"),
    )
    received_at = F.col("received_at")
    changed_at = F.col("changed_at")
    in_window = (changed_at > received_at) & (changed_at <= received_at + MATCH_WINDOW)
    return (
        join_null_safe(positions, changes, [CLIENT, "day"])
        .filter(in_window)
        .select(*MATCH_SCHEMA)
    )


def match_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Write a batch of events, and the matches that involve at least one of them.

    Prior events are filtered to the batch's clients and are never joined with each other.
    """
    event_time = F.col("event_time")
    new_events = materialize(batch.distinct())
    event_table = BatchPartitionedTable(
        warehouse, EVENTS_TABLE, EVENT_SCHEMA, dated_by=event_time
    )
    day_offsets = range(-MATCH_WINDOW.days, MATCH_WINDOW.days + 1)
    window_events = event_table.read_days(
        [
            day + offset
            for day in collect_distinct_days(new_events, event_time)
            for offset in day_offsets
        ]
    )
    prior_events = window_events.filter(F.col(BATCH_ID) < batch_id).select(
        new_events.columns
    )
    client_history = materialize(
        prior_events.join(
            broadcast_if_small(new_events.select(CLIENT)), CLIENT, "left_semi"
        )
    )

    is_change = F.col("change_id").isNotNull()
    new_changes = new_events.filter(is_change).join(
        client_history, "change_id", "left_anti"
    )
    all_changes = client_history.filter(is_change).unionByName(new_changes)
    matches = _join_within_window(new_events.filter(~is_change), all_changes).union(
        _join_within_window(client_history.filter(~is_change), new_changes)
    )
    run_concurrently(
        warehouse.spark,
        lambda: event_table.write(new_events, batch_id),
        lambda: match_log(warehouse).write(matches, batch_id),
    )


def match_flag_changes(
    warehouse: Warehouse, feed: DataFrame, changes: DataFrame
) -> DataStreamWriter:
    """Match the raw position and flag change streams. Redelivered changes are deduplicated."""
    position_events = filter_valid_clients(feed).select(
        CLIENT, F.col("received_at").alias("event_time"), "row_id"
    )
    change_events = filter_valid_changes(changes).select(
        CLIENT, F.col("changed_at").alias("event_time"), "change_id", "change_type"
    )
    events = position_events.unionByName(change_events, allowMissingColumns=True)
    return write_foreach_batch(
        events, warehouse, MATCHES_TABLE, partial(match_batch, warehouse)
    )


def stream_flag_change_matches(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay both feeds and return the positions that need re-enrichment, with their changes."""
    warehouse = Warehouse.scratch(spark)
    change_log = read_table(spark, data_dir, CHANGE_FEED)
    for positions, changes in zip(
        split_by_arrival(read_table(spark, data_dir, DAILY_FEED), deliveries),
        split_into_batches(change_log, F.col("change_id"), deliveries),
    ):
        streams = land_delivery(warehouse, DAILY_FEED, positions), land_delivery(
            warehouse, CHANGE_FEED, changes
        )
        drain(match_flag_changes(warehouse, *streams))
    return match_log(warehouse).read()
