"""SQL queries for recurring business questions, run against the published silver table."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.functions.money import total_sql
from coverlake.plans.bronze import link_bronze
from coverlake.plans.silver import SILVER_TABLE, publish_silver
from coverlake.sources.warehouse import Warehouse

CLIENT_SECURED_AMOUNT_SQL = """
    SELECT secured_amount FROM IDENTIFIER(:silver) WHERE client_number = :client
"""
MEDIUM_ENTERPRISE_COUNT_SQL = """
    SELECT count(*) AS medium_count FROM IDENTIFIER(:silver) WHERE enterprise_size = 'M'
"""
SYSTEM_EUR_TOTAL_SQL = f"""
    SELECT {total_sql("amount_eur")} AS total_eur
    FROM IDENTIFIER(:silver) WHERE source_system = :source
"""
UNSECURED_ORIGINAL_TOTAL_SQL = f"""
    SELECT {total_sql("original_amount")} AS total_original
    FROM IDENTIFIER(:silver) WHERE NOT client_secured_ind
"""


def query_silver(warehouse: Warehouse, query: str, **parameters: object) -> DataFrame:
    """Run a parameterized query with ``IDENTIFIER(:silver)`` bound to the published table."""
    warehouse.read(SILVER_TABLE)
    table_name = warehouse.catalog_name(SILVER_TABLE)
    return warehouse.spark.sql(query, {"silver": table_name, **parameters})


def _build_silver_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = link_bronze(spark, data_dir)
    publish_silver(warehouse)
    return warehouse


def client_secured_amount(
    spark: SparkSession, data_dir: str, client: int = 6991
) -> DataFrame:
    """Return the secured amount of each silver row for the given client."""
    return query_silver(
        _build_silver_warehouse(spark, data_dir),
        CLIENT_SECURED_AMOUNT_SQL,
        client=client,
    )


def medium_enterprise_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows for enterprises with 100 to 999 employees."""
    return query_silver(
        _build_silver_warehouse(spark, data_dir), MEDIUM_ENTERPRISE_COUNT_SQL
    )


def source2_total_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the EUR amounts of silver rows whose ``source_system`` is ``Source2``."""
    return query_silver(
        _build_silver_warehouse(spark, data_dir), SYSTEM_EUR_TOTAL_SQL, source="Source2"
    )


def unsecured_total_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the original-currency amounts of clients explicitly flagged as unsecured."""
    return query_silver(
        _build_silver_warehouse(spark, data_dir), UNSECURED_ORIGINAL_TOTAL_SQL
    )
