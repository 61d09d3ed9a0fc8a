"""Incrementally update stored tables from new batches and corrections.

Every step is idempotent, so a failed run is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.allocation import CAP_EUR
from coverlake.operators.batches import (
    arrival_second,
    batch_number,
    split_by_arrival,
    split_into_batches,
    epoch_day,
    collect_distinct_days,
)
from coverlake.operators.conform import (
    CLIENT,
    GROUP_KEY,
    GROUP_DAY_KEY,
    POSITION_SCHEMA,
    SOURCE1_MAPPING,
    conform,
)
from coverlake.operators.flags import (
    DELETE,
    SECURED,
    get_latest_changes,
    get_distinct_flags,
    merge_changes,
)
from coverlake.operators.joins import join_null_safe
from coverlake.operators.latest import (
    ARRIVAL_ORDER,
    ARRIVAL_SCHEMA,
    RECENCY_ORDER,
    filter_valid_keys,
    latest_per_key,
    deduplicate_positions,
)
from coverlake.operators.rates import apply_corrections, find_affected_groups
from coverlake.plans.book import SILVER_SCHEMA, Book
from coverlake.plans.bronze import link_bronze
from coverlake.plans.silver import SILVER_TABLE, publish_silver, replace_silver
from coverlake.sources.keyed_table import KeyedTable
from coverlake.sources.scratch import materialize
from coverlake.sources.tables import SCHEMAS, read_table
from coverlake.sources.warehouse import Warehouse

BATCHES = 3
RATE_TABLE = "bronze.exchange_rates"


class CurrentPositions:
    """The latest position of every client ever reported by source1."""

    TABLE = "silver.current_positions"

    def __init__(self, warehouse: Warehouse):
        schema = {"origin": "string", **ARRIVAL_SCHEMA, **POSITION_SCHEMA}
        self._table = KeyedTable(warehouse, self.TABLE, schema, [CLIENT])

    def start_from(self, extract_df: DataFrame) -> None:
        """Overwrite the table from a raw extract. Its rows get a null ``received_at`` and lose all ties."""
        initial_df = extract_df.withColumn(
            "received_at", F.lit(None).cast("timestamp_ntz")
        )
        self._table.replace(
            latest_per_key(
                _prepare_upsert_rows("source1", initial_df), [CLIENT], RECENCY_ORDER
            )
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert raw rows from the daily feed. Late-arriving rows for older dates are ignored."""
        latest_df = latest_per_key(
            _prepare_upsert_rows("source1_daily", batch_df), [CLIENT], RECENCY_ORDER
        )
        self._table.upsert(materialize(latest_df), RECENCY_ORDER)

    def read(self) -> DataFrame:
        """Return one position per client, with the ``origin`` and ``row_id`` of its source row."""
        return self._table.read().drop("received_at")


def _prepare_upsert_rows(origin: str, raw_df: DataFrame) -> DataFrame:
    positions_df = filter_valid_keys(conform(raw_df, SOURCE1_MAPPING, ARRIVAL_ORDER))
    return positions_df.withColumn("origin", F.lit(origin))


class CurrentFlags:
    """The secured indicator lookup table, maintained from its change log."""

    TABLE = "silver.secured_flags"
    _WITH_DELETIONS = "silver.flag_entries"

    def __init__(self, warehouse: Warehouse):
        schema = {**SCHEMAS["flag_changes"], CLIENT: "int"}
        self._warehouse = warehouse
        self._table = KeyedTable(warehouse, self._WITH_DELETIONS, schema, [CLIENT])
        warehouse.create_view(
            self.TABLE,
            f"""
            SELECT client_number, client_secured_ind, change_id
            FROM {warehouse.catalog_name(self._WITH_DELETIONS)}
            WHERE change_type IS DISTINCT FROM '{DELETE}'
            """,
        )

    def start_from(self, flags_df: DataFrame) -> None:
        """Overwrite the table from a full snapshot."""
        null_change_cols = {
            name: F.lit(None).cast(data_type)
            for name, data_type in SCHEMAS["flag_changes"].items()
            if name not in (CLIENT, SECURED)
        }
        self._table.replace(get_distinct_flags(flags_df).withColumns(null_change_cols))

    def merge(self, changes_df: DataFrame) -> None:
        """Apply raw change log rows. The result is independent of batch order."""
        self._table.merge(materialize(get_latest_changes(changes_df)), merge_changes)

    def read(self) -> DataFrame:
        """Return each non-deleted client's indicator and the ID of the change that set it, if any."""
        return self._warehouse.read(self.TABLE)


class DailySilver:
    """Silver table for the daily feed, capped per group and day and partitioned by snapshot date.

    Each row stores its arrival time, so a date can be rebuilt from its existing partition and
    the new rows without reprocessing the feed.
    """

    TABLE = "silver.daily_positions"
    PROGRESS = "silver.daily_positions_progress"

    def __init__(self, warehouse: Warehouse, lookups: Book, cap: float = CAP_EUR):
        self._warehouse = warehouse
        self._lookups = lookups
        self._cap = cap
        warehouse.declare(
            self.TABLE, {**ARRIVAL_SCHEMA, **SILVER_SCHEMA}, ["snapshot_date"]
        )
        warehouse.declare(self.PROGRESS, ARRIVAL_SCHEMA)

    def catch_up(self, feed_df: DataFrame) -> None:
        """Ingest raw rows received since the last run and rebuild the affected date partitions."""
        new_df = filter_valid_keys(
            conform(self._unseen(feed_df), SOURCE1_MAPPING, ARRIVAL_ORDER)
        )
        snapshot_date = F.col("snapshot_date")
        affected_days = collect_distinct_days(new_df, snapshot_date)
        if not affected_days:
            return

        existing_df = self._warehouse.read(self.TABLE).filter(
            epoch_day(snapshot_date).isin(affected_days)
        )
        deduped_df = materialize(
            deduplicate_positions(new_df.union(existing_df.select(new_df.columns)))
        )
        rebuilt_df = self._lookups.to_silver(deduped_df, self._cap, GROUP_DAY_KEY)
        self._warehouse.replace_partitions(
            self.TABLE, rebuilt_df.hint("rebalance", "snapshot_date")
        )

        # Update the watermark last, so a run that fails earlier is reprocessed in full.
        arrivals_df = deduped_df.select(*ARRIVAL_ORDER).orderBy(
            *ARRIVAL_ORDER, ascending=False
        )
        self._warehouse.replace(self.PROGRESS, arrivals_df.limit(1))

    def read(self) -> DataFrame:
        """Return the silver rows for all dates."""
        return self._warehouse.read(self.TABLE).select(*SILVER_SCHEMA)

    def _unseen(self, feed_df: DataFrame) -> DataFrame:
        # Collect the timestamp as a string to avoid time zone conversion in Python.
        received_at = F.col("received_at")
        row_id = F.col("row_id")
        watermark = (
            self._warehouse.read(self.PROGRESS)
            .select(received_at.cast("string"), row_id)
            .first()
        )
        if watermark is None:
            return feed_df
        cutoff = F.lit(watermark.received_at).cast("timestamp_ntz")
        return feed_df.filter(
            (received_at > cutoff)
            | ((received_at == cutoff) & (row_id > watermark.row_id))
        )


def restate_silver(
    warehouse: Warehouse, corrections_df: DataFrame, cap: float = CAP_EUR
) -> DataFrame:
    """Merge corrected rates into bronze and recompute the affected groups in silver.

    A corrected amount changes the remaining cap for later rows in its group, so whole groups are
    rebuilt from bronze using the lenient rules. Other groups are carried over unchanged, so ``cap``
    must match the value silver was built with. Returns the restated table.
    """
    warehouse.replace(
        RATE_TABLE, apply_corrections(warehouse.read(RATE_TABLE), corrections_df)
    )

    book = Book.from_bronze(warehouse)
    affected_groups_df = find_affected_groups(book.positions, corrections_df)
    rebuilt_df = book.to_silver(
        join_null_safe(book.positions, affected_groups_df, GROUP_KEY, "left_semi"), cap
    )
    unaffected_df = join_null_safe(
        warehouse.read(SILVER_TABLE), affected_groups_df, GROUP_KEY, "left_anti"
    )
    return replace_silver(
        warehouse, unaffected_df.unionByName(rebuilt_df.select(*SILVER_SCHEMA))
    )


def _repeat_last_batch(batches: list[DataFrame]) -> list[DataFrame]:
    """Repeat the last batch to simulate a scheduler retry after a lost acknowledgement."""
    return [*batches, batches[-1]]


def upsert_current_positions(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Load the initial extract, upsert the daily feed in batches, and return the current positions."""
    table = CurrentPositions(Warehouse.scratch(spark))
    table.start_from(read_table(spark, data_dir, "source1"))
    batches = split_by_arrival(
        read_table(spark, data_dir, "source1_daily"), num_batches
    )
    for batch_df in _repeat_last_batch(batches):
        table.merge(batch_df)
    return table.read()


def merge_flag_changes(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Load the indicator lookup, merge its change log in batches, and return the result."""
    table = CurrentFlags(Warehouse.scratch(spark))
    table.start_from(read_table(spark, data_dir, "secured_flags"))
    changes_df = read_table(spark, data_dir, "flag_changes")
    for batch_df in _repeat_last_batch(
        split_into_batches(changes_df, F.col("change_id"), num_batches)
    ):
        table.merge(batch_df)
    return table.read()


def incremental_silver_by_snapshot(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Load the daily feed incrementally at successive arrival cutoffs and return the daily table."""
    book = Book.from_folder(spark, data_dir)
    table = DailySilver(Warehouse.scratch(spark), book)
    feed_df = book.table("source1_daily")
    batch_no = batch_number(feed_df, arrival_second(), num_batches)
    for cumulative_df in _repeat_last_batch(
        [feed_df.filter(batch_no <= i) for i in range(num_batches)]
    ):
        table.catch_up(cumulative_df)
    return table.read()


def restate_after_rate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver at the original rates, apply the corrections, and return the restated table."""
    warehouse = link_bronze(spark, data_dir)
    publish_silver(warehouse)
    return restate_silver(warehouse, read_table(spark, data_dir, "rate_corrections"))
