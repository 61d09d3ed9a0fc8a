"""Allocate each group's daily cap in arrival order (FIFO).

The grants table is the job's only state. It records which clients have a grant and how much of each
cap is used. Unlike keyed streaming state, it doesn't force a large group into a single task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverlake.concurrency import run_concurrently
from coverlake.functions.money import sum_exact_values, exact_sum
from coverlake.operators.allocation import CAP_EUR, allocate_cap_by_row
from coverlake.operators.batches import collect_distinct_days
from coverlake.operators.conform import CLIENT, GROUP_DAY_KEY, SOURCE1_MAPPING, conform
from coverlake.operators.flags import SECURED
from coverlake.operators.joins import broadcast_if_small, join_null_safe
from coverlake.operators.latest import ARRIVAL_ORDER, first_per_key, filter_valid_keys
from coverlake.operators.rates import price_strictly
from coverlake.operators.running import slice_by_order
from coverlake.operators.skew import find_hot_keys
from coverlake.plans.book import Book
from coverlake.sources.scratch import materialize
from coverlake.sources.warehouse import Warehouse
from coverlake.streaming.feeds import NUM_DELIVERIES, replay_daily_feed
from coverlake.streaming.sinks import (
    BATCH_ID,
    BatchPartitionedTable,
    write_foreach_batch,
)

GRANTS_TABLE = "live.cap_grants"
GRANT_SCHEMA = {
    "row_id": "bigint",
    "client_group": "string",
    "snapshot_date": "date",
    "client_number": "int",
    "amount_eur": "double",
    "secured_amount": "double",
}

_CLAIM_KEY = (*GROUP_DAY_KEY, CLIENT)


def grant_log(warehouse: Warehouse) -> BatchPartitionedTable:
    """Return the table of grants made so far."""
    return BatchPartitionedTable(
        warehouse, GRANTS_TABLE, GRANT_SCHEMA, dated_by=F.col("snapshot_date")
    )


def _sum_prior_grants(claims: DataFrame, prior_grants: DataFrame) -> DataFrame:
    """Sum prior cap usage as ``taken`` for the groups and dates in the materialized ``claims``.

    Clients without a new claim are aggregated under a null key, so the grants are scanned once and
    the shuffle size is bounded by the number of claims.
    """
    cap_keys = broadcast_if_small(claims.select(*GROUP_DAY_KEY))
    claim_keys = broadcast_if_small(
        claims.select(*_CLAIM_KEY, F.col(CLIENT).alias("again"))
    )
    return (
        join_null_safe(
            join_null_safe(prior_grants, cap_keys, GROUP_DAY_KEY, "left_semi"),
            claim_keys,
            _CLAIM_KEY,
            "left",
        )
        .groupBy(*GROUP_DAY_KEY, F.col("again").alias(CLIENT))
        .agg(exact_sum("amount_eur").alias("taken"))
    )


def serve_claims(
    grants: BatchPartitionedTable,
    claims: DataFrame,
    batch_id: int,
    cap: float = CAP_EUR,
) -> None:
    """Write a grant for the first claim per group, date and client, unless one already exists."""
    first_claims = materialize(first_per_key(claims, _CLAIM_KEY, ARRIVAL_ORDER))
    days, hot_keys = run_concurrently(
        claims.sparkSession,
        lambda: collect_distinct_days(first_claims, F.col("snapshot_date")),
        lambda: find_hot_keys(first_claims, GROUP_DAY_KEY),
    )
    prior_grants = grants.read_days(days).filter(F.col(BATCH_ID) < batch_id)
    client_usage = materialize(_sum_prior_grants(first_claims, prior_grants))
    cap_usage = client_usage.groupBy(*GROUP_DAY_KEY).agg(
        sum_exact_values("taken").alias("taken")
    )
    pending = join_null_safe(
        join_null_safe(first_claims, client_usage, _CLAIM_KEY, "left_anti"),
        cap_usage,
        GROUP_DAY_KEY,
        "left",
    )
    sliced = slice_by_order(pending, hot_keys, GROUP_DAY_KEY, ARRIVAL_ORDER)
    allocated = allocate_cap_by_row(
        sliced, F.col("amount_eur"), GROUP_DAY_KEY, ARRIVAL_ORDER, cap, F.col("taken")
    )
    grants.write(allocated, batch_id)


def grant_caps(
    warehouse: Warehouse, feed: DataFrame, lookups: Book, cap: float = CAP_EUR
) -> DataStreamWriter:
    """Allocate caps to incoming secured positions with a positive euro amount. Grants are final."""
    positions = filter_valid_keys(conform(feed, SOURCE1_MAPPING, ARRIVAL_ORDER))
    claims = (
        lookups.flags.attach_agreed(price_strictly(positions, lookups.rates))
        .filter(F.col(SECURED) & (F.col("amount_eur") > 0))
        .select(*ARRIVAL_ORDER, *_CLAIM_KEY, "amount_eur")
    )
    handler = partial(serve_claims, grant_log(warehouse), cap=cap)
    return write_foreach_batch(claims, warehouse, GRANTS_TABLE, handler)


def stream_cap_allocation(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the daily feed and return the resulting grants, one per allocated position."""
    warehouse = Warehouse.scratch(spark)
    job = partial(grant_caps, lookups=Book.from_folder(spark, data_dir))
    replay_daily_feed(warehouse, data_dir, job, deliveries)
    return grant_log(warehouse).read()
