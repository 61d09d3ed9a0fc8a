"""Gold layer: a star schema at group, client and day grain, reconciled against silver."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.concurrency import run_concurrently
from coverlake.functions.money import total
from coverlake.operators.conform import CLIENT, GROUP_KEY
from coverlake.operators.joins import broadcast_if_small, join_null_safe, join_lookup
from coverlake.operators.running import nulls_lowest
from coverlake.plans.book import SILVER_SCHEMA
from coverlake.plans.bronze import link_bronze
from coverlake.plans.silver import SILVER_TABLE, publish_silver
from coverlake.sources.warehouse import Warehouse

CLIENT_DIMENSION = "gold.clients"
GROUP_DIMENSION = "gold.groups"
FACT_TABLE = "gold.exposure"

CLIENT_ATTRIBUTES = (
    "country",
    "number_of_employees",
    "onboarding_date",
    "loan_check",
    "discount_check",
)

# Maps each fact table measure to the silver column it sums.
_TOTALS = {"total_eur": "amount_eur", "total_secured": "secured_amount"}
# Facts are stored as doubles, so totals may differ by this fraction of the summed absolute amounts.
_ROUNDING_TOLERANCE = 1e-12


class MartValidationError(RuntimeError):
    """The fact table failed a referential integrity check or does not reconcile with silver."""


def build_gold(warehouse: Warehouse) -> None:
    """Rebuild both dimensions and the fact table from the published silver table.

    Dimension keys are stable and rows are retained even if they disappear from silver. The old facts
    therefore stay valid until the new ones pass validation, and an interrupted run is safe to retry.
    """
    silver_df = warehouse.read(SILVER_TABLE)
    client_dim_df, group_dim_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            CLIENT_DIMENSION, _build_client_dimension(warehouse, silver_df)
        ),
        lambda: warehouse.replace(
            GROUP_DIMENSION, _build_group_dimension(warehouse, silver_df)
        ),
    )
    aggregated_df = silver_df.groupBy(*GROUP_KEY, _client_key(), "snapshot_date").agg(
        F.count("*").alias("row_count"),
        *(total(source).alias(name) for name, source in _TOTALS.items()),
    )
    fact_df = join_null_safe(
        aggregated_df, broadcast_if_small(group_dim_df), GROUP_KEY, "left"
    ).select("group_key", *aggregated_df.drop(*GROUP_KEY).columns)

    def validate_facts(written_df: DataFrame) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: require_unique_dimension_match(
                written_df, client_dim_df, "client_key"
            ),
            lambda: require_unique_dimension_match(
                written_df, group_dim_df, "group_key"
            ),
            lambda: require_reconciled(written_df, silver_df),
        )

    warehouse.replace(FACT_TABLE, fact_df, validate_facts)


def read_gold(warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to its dimensions."""
    fact_df = join_lookup(
        warehouse.read(FACT_TABLE), warehouse.read(GROUP_DIMENSION), ["group_key"]
    )
    grain = "group_key", "client_key", *GROUP_KEY, CLIENT, "snapshot_date"
    return join_lookup(
        fact_df, warehouse.read(CLIENT_DIMENSION), ["client_key"]
    ).select(*grain, *CLIENT_ATTRIBUTES, "row_count", *_TOTALS)


def require_unique_dimension_match(
    fact_df: DataFrame, dim_df: DataFrame, key: str
) -> None:
    """Validate that every fact row matches exactly one dimension row."""
    match_counts_df = (
        fact_df.select(key).distinct().join(dim_df.groupBy(key).count(), key, "left")
    )
    if violation := match_counts_df.filter(~F.col("count").eqNullSafe(1)).first():
        raise MartValidationError(
            f"{key} {violation[key]} has {violation['count'] or 0} rows in its dimension"
        )


def require_reconciled(fact_df: DataFrame, silver_df: DataFrame) -> None:
    """Validate that the facts reconcile with silver's row count and totals."""
    abs_total = F.sum(F.abs(F.col("amount_eur")) + F.abs(F.col("secured_amount")))
    row_count, *totals = (
        fact_df.agg(F.sum("row_count"), *map(total, _TOTALS)).fillna(0).first()
    )
    silver_stats = (
        silver_df.agg(abs_total, F.count("*"), *map(total, _TOTALS.values()))
        .fillna(0)
        .first()
    )
    if row_count != silver_stats[1] or not all(
        math.isclose(
            actual,
            expected,
            rel_tol=_ROUNDING_TOLERANCE,
            abs_tol=_ROUNDING_TOLERANCE * silver_stats[0],
        )
        for actual, expected in zip(totals, silver_stats[2:])
    ):
        raise MartValidationError(
            f"The facts add up to {(row_count, *totals)}, but silver to {silver_stats[1:]}"
        )


def _client_key() -> Column:
    return nulls_lowest(CLIENT).alias("client_key")


def _build_client_dimension(warehouse: Warehouse, silver_df: DataFrame) -> DataFrame:
    """Build client rows from each attribute's latest non-empty value, taking the highest on a tie."""

    def get_latest_value(name: str) -> Column:
        has_value = (
            F.col(name) != "" if SILVER_SCHEMA[name] == "string" else F.isnotnull(name)
        )
        dated_value = F.when(
            has_value & F.isnotnull(CLIENT), F.struct("snapshot_date", name)
        )
        return F.max(dated_value)[name].alias(name)

    current_df = silver_df.groupBy(_client_key(), CLIENT).agg(
        *map(get_latest_value, CLIENT_ATTRIBUTES)
    )
    if not warehouse.is_published(CLIENT_DIMENSION):
        return current_df
    current_keys_df = current_df.select("client_key")
    return current_df.union(
        warehouse.read(CLIENT_DIMENSION).join(current_keys_df, "client_key", "anti")
    )


def _build_group_dimension(warehouse: Warehouse, silver_df: DataFrame) -> DataFrame:
    """Append new groups with surrogate keys above the current maximum, one key range per partition."""
    warehouse.declare(
        GROUP_DIMENSION, {"group_key": "bigint", "client_group": "string"}
    )
    existing_df = warehouse.read(GROUP_DIMENSION)
    max_key = existing_df.agg(F.max("group_key")).first()[0] or 0
    new_df = join_null_safe(
        silver_df.select(*GROUP_KEY).distinct(), existing_df, GROUP_KEY, "left_anti"
    )
    return existing_df.union(
        new_df.select(max_key + 1 + F.monotonically_increasing_id(), *GROUP_KEY)
    )


def gold_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, build the gold layer from it, and return the facts with their dimensions."""
    warehouse = link_bronze(spark, data_dir)
    publish_silver(warehouse)
    build_gold(warehouse)
    return read_gold(warehouse)
