"""Client position DataFrames for each stage between the raw tables and silver."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.concurrency import run_concurrently
from coverlake.functions.codes import enterprise_size
from coverlake.functions.money import exact_sum
from coverlake.operators.allocation import CAP_EUR, allocate_cap, plan_group_splits
from coverlake.operators.conform import (
    CLIENT,
    GROUP_KEY,
    MAPPINGS,
    POSITION_SCHEMA,
    conform,
    union_tables,
)
from coverlake.operators.flags import SECURED, SecuredFlags
from coverlake.operators.latest import ARRIVAL_ORDER, deduplicate_positions
from coverlake.operators.rates import price
from coverlake.operators.running import add_running_totals, slice_by_number
from coverlake.operators.skew import find_hot_keys
from coverlake.sources import files
from coverlake.sources.tables import read_table
from coverlake.sources.warehouse import Warehouse

SOURCES = ("source1", "source2")

ENRICHED_SCHEMA = {
    **POSITION_SCHEMA,
    "amount_eur": "double",
    "client_secured_ind": "boolean",
    "enterprise_size": "string",
}
SILVER_SCHEMA = {**ENRICHED_SCHEMA, "secured_amount": "double"}


def with_enterprise_size(positions: DataFrame) -> DataFrame:
    """Add ``enterprise_size``, derived from the number of employees."""
    return positions.withColumn(
        "enterprise_size", enterprise_size(F.col("number_of_employees"))
    )


class Book:
    """Views over one set of raw tables, loaded by name through the ``table`` callable."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = cache(table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Book":
        """Create a book from a folder's input tables, or from bronze if it is a warehouse root."""
        if not files.exists(spark, f"{data_dir}/bronze"):
            return cls(lambda name: read_table(spark, data_dir, name))
        warehouse = Warehouse(spark, data_dir)
        return cls(
            lambda name: spark.read.parquet(warehouse.location(f"bronze.{name}"))
        )

    @classmethod
    def from_bronze(cls, warehouse: Warehouse) -> "Book":
        """Create a book from a warehouse's bronze tables."""
        return cls(lambda name: warehouse.read(f"bronze.{name}"))

    def sources(self, *columns: Column | str) -> dict[str, DataFrame]:
        """Return both raw source tables keyed by name, selecting only ``columns`` if given."""
        return {
            source: self.table(source).select(list(columns) or "*")
            for source in SOURCES
        }

    def conformed(self, source: str, *passthrough_columns: Column | str) -> DataFrame:
        """Conform a source table to the position schema, passing through the given raw columns."""
        return conform(self.table(source), MAPPINGS[source], passthrough_columns)

    @property
    def rates(self) -> DataFrame:
        """The exchange rate lookup."""
        return self.table("exchange_rates")

    @cached_property
    def flags(self) -> SecuredFlags:
        """The secured indicator lookup."""
        return SecuredFlags(self.table("secured_flags"))

    @cached_property
    def positions(self) -> DataFrame:
        """The union of both source systems' positions, with an ``origin`` column."""
        return union_tables({source: self.conformed(source) for source in SOURCES})

    @cached_property
    def priced(self) -> DataFrame:
        """The positions with ``exchange_rate`` and ``amount_eur``."""
        return price(self.positions, self.rates)

    @cached_property
    def enriched(self) -> DataFrame:
        """The priced positions with their secured flag and size band."""
        return self.enrich(self.positions)

    @cached_property
    def daily(self) -> DataFrame:
        """The positions of the daily feed, with the arrival order columns."""
        return self.conformed("source1_daily", *ARRIVAL_ORDER)

    @cached_property
    def standing(self) -> DataFrame:
        """The daily positions, deduplicated to the latest record per client and snapshot date."""
        return deduplicate_positions(self.daily)

    def enrich(self, positions: DataFrame) -> DataFrame:
        """Add the rate, euro amount, secured flag and size band to batch or streaming positions."""
        return with_enterprise_size(self.flags.attach(price(positions, self.rates)))

    def to_silver(
        self,
        positions: DataFrame,
        cap: float = CAP_EUR,
        group_key: Sequence[str] = GROUP_KEY,
        tie_break: Sequence[str] = tuple(ENRICHED_SCHEMA),
    ) -> DataFrame:
        """Enrich positions with this book's lookups and allocate one cap per ``group_key``."""
        enriched, group_splits = run_concurrently(
            positions.sparkSession,
            lambda: self.enrich(positions),
            lambda: plan_group_splits(positions, group_key),
        )
        return allocate_cap(enriched, tie_break, cap, group_splits)

    def silver(self, cap: float = CAP_EUR) -> DataFrame:
        """Build the silver rows for both source systems without publishing them."""
        return self.to_silver(self.positions, cap).select(*SILVER_SCHEMA)

    def claims(self, *aggregates: Column) -> DataFrame:
        """Sum the euro amounts into an exact ``claim`` per group and secured client."""
        secured = self.enriched.filter(SECURED).groupBy(*GROUP_KEY, CLIENT)
        return secured.agg(exact_sum("amount_eur").alias("claim"), *aggregates)

    def ledger(self, client_totals: DataFrame, *claim_columns: str) -> DataFrame:
        """Add running totals of the claims. Expects one row per group and client of this book."""
        sliced = slice_by_number(
            client_totals, find_hot_keys(self.positions, GROUP_KEY), CLIENT
        )
        return add_running_totals(sliced, GROUP_KEY, [CLIENT], claim_columns)
