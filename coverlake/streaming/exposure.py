"""Incrementally maintain the current exposure of each client group from the daily feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coverlake.functions.money import EXACT_TYPE, sum_exact_values, exact_sum
from coverlake.operators.conform import CLIENT, GROUP_DAY_KEY, SOURCE1_MAPPING, conform
from coverlake.operators.joins import join_null_safe, join_lookup
from coverlake.operators.latest import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    RECENCY_ORDER,
    filter_valid_keys,
    latest_per_key,
)
from coverlake.operators.rates import price_strictly
from coverlake.plans.book import Book
from coverlake.sources.keyed_table import KeyedTable
from coverlake.sources.scratch import materialize
from coverlake.sources.warehouse import Warehouse
from coverlake.streaming.feeds import NUM_DELIVERIES, replay_daily_feed
from coverlake.streaming.sinks import BATCH_ID, write_foreach_batch

# Stored fields of a client's position. Order matters: struct comparison determines which is newer.
_HOLDING_SCHEMA = {
    "snapshot_date": "date",
    **ARRIVAL_SCHEMA,
    "client_group": "string",
    "amount_eur": "double",
}
_TOTALS_SCHEMA = {
    "client_group": "string",
    "snapshot_date": "date",
    "client_count": "bigint",
    "unpriced_count": "bigint",
    "exposure": EXACT_TYPE,
    BATCH_ID: "bigint",
}
_GROUP_TOTALS_SQL = """
    SELECT client_group,
           sum(client_count) AS client_count,
           sum(unpriced_count) AS unpriced_count,
           double(sum(exposure.fixed) FILTER (WHERE client_count > unpriced_count))
               + sum(exposure.rest) FILTER (WHERE client_count > unpriced_count) AS total_eur,
           max(snapshot_date) AS latest_date
    FROM {}
    WHERE client_count > 0
    GROUP BY client_group
"""


class GroupExposure:
    """Group totals that are updated incrementally when a client's position is replaced.

    One table stores each client's current position, so it can be retracted from its previous group.
    The other stores the totals per group and snapshot date; this grain allows a group's latest
    date to revert to an earlier one when a client leaves.
    """

    TABLE = "live.group_exposure"
    _BY_DAY = "live.group_day_exposure"

    def __init__(self, warehouse: Warehouse):
        holdings_schema = {CLIENT: "int", **_HOLDING_SCHEMA}
        self._warehouse = warehouse
        self._holdings = KeyedTable(
            warehouse, "live.client_exposure", holdings_schema, [CLIENT]
        )
        self._totals = KeyedTable(
            warehouse, self._BY_DAY, _TOTALS_SCHEMA, GROUP_DAY_KEY
        )
        warehouse.create_view(
            self.TABLE, _GROUP_TOTALS_SQL.format(warehouse.catalog_name(self._BY_DAY))
        )

    def apply(self, positions: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of priced positions idempotently.

        The totals are written first, tagged with the batch ID. If the job fails between the two
        writes, the retry computes the same deltas and skips the totals that already include them.
        """
        latest = materialize(latest_per_key(positions, [CLIENT], RECENCY_ORDER))
        changes = materialize(
            _find_position_changes(self._holdings.read_for(latest), latest)
        )
        deltas = materialize(
            _compute_deltas(changes).withColumn(
                BATCH_ID, F.lit(batch_id).cast("bigint")
            )
        )
        should_retain = (F.col("client_count") > 0) | (F.col(BATCH_ID) == batch_id)
        self._totals.merge(
            deltas, partial(_apply_deltas_once, batch_id=batch_id), keep=should_retain
        )
        self._holdings.put(changes.select(CLIENT, "new.*"))

    def read(self) -> DataFrame:
        """Return one row per group that has clients."""
        return self._warehouse.read(self.TABLE)


def _find_position_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` position of each client that is new or has a newer position."""
    joined = join_lookup(
        incoming.select(CLIENT, F.struct(*_HOLDING_SCHEMA).alias("new")),
        materialize(existing.select(CLIENT, F.struct(*_HOLDING_SCHEMA).alias("old"))),
        [CLIENT],
    )
    return joined.filter(F.isnull("old") | (F.col("new") > F.col("old")))


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate position changes into net deltas per group and snapshot date."""
    old = F.col("old")
    new = F.col("new")
    sign = F.col("sign")
    signed_entries = F.array(
        new.withField("sign", F.lit(1)), old.withField("sign", F.lit(-1))
    )
    return (
        changes.select(F.inline(signed_entries))
        .filter(sign.isNotNull())
        .groupBy(*GROUP_DAY_KEY)
        .agg(
            F.sum(sign).alias("client_count"),
            F.sum(F.when(F.isnull("amount_eur"), sign).otherwise(0)).alias(
                "unpriced_count"
            ),
            exact_sum(sign * F.col("amount_eur")).alias("exposure"),
        )
    )


def _apply_deltas_once(totals: DataFrame, moves: DataFrame, batch_id: int) -> DataFrame:
    unapplied = join_null_safe(
        moves, totals.filter(F.col(BATCH_ID) == batch_id), GROUP_DAY_KEY, "left_anti"
    )
    return (
        totals.unionByName(unapplied)
        .groupBy(*GROUP_DAY_KEY)
        .agg(
            F.sum("client_count").alias("client_count"),
            F.sum("unpriced_count").alias("unpriced_count"),
            sum_exact_values("exposure").alias("exposure"),
            F.max(BATCH_ID).alias(BATCH_ID),
        )
    )


def track_group_exposure(
    warehouse: Warehouse, feed: DataFrame, lookups: Book
) -> DataStreamWriter:
    """Update :class:`GroupExposure` as daily rows arrive."""
    positions = filter_valid_keys(conform(feed, SOURCE1_MAPPING, ARRIVAL_ORDER))
    holdings = price_strictly(positions, lookups.rates).select(CLIENT, *_HOLDING_SCHEMA)
    return write_foreach_batch(
        holdings, warehouse, GroupExposure.TABLE, GroupExposure(warehouse).apply
    )


def stream_group_exposure(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay the daily feed and return each group's exposure from its clients' latest positions."""
    warehouse = Warehouse.scratch(spark)
    job = partial(track_group_exposure, lookups=Book.from_folder(spark, data_dir))
    replay_daily_feed(warehouse, data_dir, job, deliveries)
    return GroupExposure(warehouse).read()
