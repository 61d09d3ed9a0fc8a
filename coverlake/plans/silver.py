"""The silver layer: both systems' positions in one table, in euros and with secured amounts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from coverlake.concurrency import run_concurrently
from coverlake.functions.dates import has_date_shape
from coverlake.functions.money import total
from coverlake.operators.allocation import (
    CAP_EUR,
    allocate_cap_by_row,
    plan_group_splits,
)
from coverlake.operators.conform import (
    CLIENT,
    GROUP_KEY,
    POSITION_COLUMNS,
    union_tables,
)
from coverlake.operators.flags import SECURED
from coverlake.operators.rates import price, price_strictly
from coverlake.operators.running import slice_by_order
from coverlake.operators.statistics import count_where
from coverlake.plans.book import (
    ENRICHED_SCHEMA,
    SILVER_SCHEMA,
    SOURCES,
    Book,
    with_enterprise_size,
)
from coverlake.plans.bronze import (
    BRONZE_SCHEMAS,
    link_bronze,
    load_bronze,
    unpack_delivery,
)
from coverlake.sources.export import export_csv, read_export
from coverlake.sources.scratch import new_scratch_folder
from coverlake.sources.warehouse import Warehouse

SILVER_TABLE = "silver.positions"
BUSINESS_VIEW = "silver.final"

# Maps silver columns to the names used by existing reports.
BUSINESS_NAMES = {
    "source_system": "SourceSystem",
    "client_group": "ClientGroup",
    "client_number": "ClientNumber",
    "original_amount": "OriginalAmount",
    "original_currency": "OriginalCurrency",
    "number_of_employees": "NumberOfEmployees",
    "onboarding_date": "OnboardingDate",
    "loan_check": "LoanCheck",
    "country": "Country",
    "discount_check": "DiscountCheck",
    "snapshot_date": "SnapshotDate",
    "amount_eur": "AmountEUR",
    "client_secured_ind": "ClientSecuredIND",
    "enterprise_size": "EnterprizeSize",
    "secured_amount": "SecuredAmount",
}

# Silver is clustered by client group. A Bloom filter lets single-client lookups skip row groups.
_WRITE_OPTIONS = {
    "compression": "zstd",
    f"parquet.bloom.filter.enabled#{CLIENT}": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(8 * 1024**2),
}

STAGES = (*SOURCES, "combined", "after_rates", "after_flags", "after_size")

_log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """Raised when a job that must preserve the row count drops or duplicates rows."""


@dataclass(frozen=True)
class BuildReport:
    """Row counts per stage of a silver build, and malformed date counts per source."""

    rows: Mapping[str, int]
    malformed_dates: Mapping[str, int]


def count_stages(book: Book) -> DataFrame:
    """Compute ``row_count`` for each stage and ``malformed_dates`` for each source.

    In a single pass, three copies of each row go through the real lookup joins: with neither join
    key, with the rate key, and with both. They are pre-aggregated by client before the flag join.
    Metrics observed upstream of the build's shuffle would double-count retried tasks.
    """
    key_count = F.col("keys")
    is_malformed = (~has_date_shape(F.col("client_since"))).alias("malformed")
    probe_df = (
        union_tables(
            {source: book.conformed(source, is_malformed) for source in SOURCES}
        )
        .withColumn("keys", F.explode(F.lit([0, 1, 2])))
        .withColumn(
            "original_currency", F.when(key_count > 0, F.col("original_currency"))
        )
        .withColumn(CLIENT, F.when(key_count > 1, F.col(CLIENT)))
    )

    def count_rows(condition: Column) -> Column:
        return F.nvl(count_where(condition), F.lit(0))

    source_filters = [
        (key_count == 0) & (F.col("origin") == source) for source in SOURCES
    ]
    counts = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            count_rows(stage_filter).alias("row_count"),
            count_rows(stage_filter & F.col("malformed")).alias("malformed_dates"),
        )
        for stage_no, (stage, stage_filter) in enumerate(
            zip(
                STAGES,
                [
                    *source_filters,
                    key_count == 0,
                    key_count == 1,
                    key_count == 2,
                    key_count == 2,
                ],
            ),
            start=1,
        )
    )
    client_counts_df = (
        price(probe_df, book.rates)
        .groupBy(key_count, "origin", "malformed", CLIENT)
        .count()
    )
    flagged_df = book.flags.attach(client_counts_df)
    return flagged_df.agg(F.array(*counts).alias("stages")).select(F.inline("stages"))


def _build_report(stage_rows: Sequence[Row], published_count: int) -> BuildReport:
    counts = {row.stage: row for row in stage_rows}
    return BuildReport(
        {stage: counts[stage].row_count for stage in STAGES[:-1]}
        | {STAGES[-1]: published_count},
        {source: counts[source].malformed_dates for source in SOURCES},
    )


def create_business_view(warehouse: Warehouse) -> None:
    """Create the ``silver.final`` view with the column names that existing reports use.

    The view reads the files directly, because other sessions would cache the table's file listing.
    """
    columns = ", ".join(f"{name} AS {alias}" for name, alias in BUSINESS_NAMES.items())
    folder = warehouse.location(SILVER_TABLE).replace("`", "``")
    warehouse.create_view(BUSINESS_VIEW, f"SELECT {columns} FROM parquet.`{folder}`")


def replace_silver(
    warehouse: Warehouse,
    df: DataFrame,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite the silver table, refresh the ``silver.final`` view and return the table."""
    if warehouse.is_published(SILVER_TABLE):
        # After an interrupted run, the view may still point to the location about to be written.
        create_business_view(warehouse)
    published_df = warehouse.replace(SILVER_TABLE, df, check, _WRITE_OPTIONS)
    create_business_view(warehouse)
    return published_df


def publish_silver(warehouse: Warehouse, cap: float = CAP_EUR) -> DataFrame:
    """Build silver from the four bronze tables, replace the published table and return it."""
    return replace_silver(warehouse, Book.from_bronze(warehouse).silver(cap))


def refresh_silver(
    warehouse: Warehouse,
    export_folder: str,
    cap: float = CAP_EUR,
    export: Callable[[DataFrame, str], None] = export_csv,
    book: Book | None = None,
) -> BuildReport:
    """Publish silver, export the published table (as CSV by default) and return a build report.

    Both outputs are overwritten, so a run interrupted at any point can safely be rerun.
    ``book`` defaults to one built from the warehouse's bronze tables.

    Stage counts run last, so a failed run doesn't scan the sources for a report it never returns.
    Published rows are counted by the write tasks. These run in the job's result stage, where Spark
    counts each task once even if it is retried.
    """
    book = book or Book.from_bronze(warehouse)
    observation = Observation()
    silver_df = book.silver(cap).observe(observation, F.count("*").alias("rows"))
    export(replace_silver(warehouse, silver_df), export_folder)
    report = _build_report(count_stages(book).collect(), observation.get["rows"])
    _log.info("Published %s: %s", warehouse.catalog_name(SILVER_TABLE), report)
    return report


def refresh_all(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    export_folder: str,
    cap: float = CAP_EUR,
) -> BuildReport:
    """Load the delivered files of each feed into bronze, then refresh silver and its export."""
    load_bronze(warehouse, paths)
    return refresh_silver(warehouse, export_folder, cap)


def build_strict_silver(book: Book, cap: float = CAP_EUR) -> DataFrame:
    """Build silver with strict enrichment and allocation rules.

    Lookup joins can't fan out, amounts without a rate are null, conflicting flags are unknown,
    and a row's secured amount never exceeds its own amount.
    """
    flagged_df, splits = run_concurrently(
        book.positions.sparkSession,
        lambda: book.flags.attach_agreed(price_strictly(book.positions, book.rates)),
        lambda: plan_group_splits(book.positions),
    )
    enriched_df = with_enterprise_size(flagged_df).select(*ENRICHED_SCHEMA)
    order_columns = [
        CLIENT,
        *(name for name in POSITION_COLUMNS if name not in (*GROUP_KEY, CLIENT)),
    ]
    if splits.has_hot_clients:
        sliced_df = slice_by_order(
            enriched_df, splits.hot_groups, GROUP_KEY, order_columns
        )
    else:
        sliced_df = splits.slice(enriched_df)
    return allocate_cap_by_row(
        sliced_df,
        F.when(F.col(SECURED), F.col("amount_eur")),
        GROUP_KEY,
        order_columns,
        cap,
    )


def publish_strict_silver(warehouse: Warehouse, cap: float = CAP_EUR) -> DataFrame:
    """Build strict silver, and publish it only if its row count matches the sources."""
    book = Book.from_bronze(warehouse)

    def validate_row_count(written_df: DataFrame) -> None:
        expected, actual = run_concurrently(
            warehouse.spark, book.positions.count, written_df.count
        )
        if actual != expected:
            raise RowCountMismatchError(
                f"{expected} source rows became {actual} silver rows"
            )

    return replace_silver(
        warehouse, build_strict_silver(book, cap), check=validate_row_count
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and export silver from the input tables, and return the published table."""
    warehouse = link_bronze(spark, data_dir)
    refresh_silver(warehouse, warehouse.folder("export"))
    return warehouse.read(SILVER_TABLE)


def silver_build_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish strict silver from the input tables, and return the published table."""
    return publish_strict_silver(link_bronze(spark, data_dir))


def silver_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the silver build without building the table."""
    return count_stages(Book.from_folder(spark, data_dir)).drop("malformed_dates")


def publish_silver_for_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``silver.Final`` in the catalog, and describe its columns as another session sees it.

    Unlike the other jobs this one publishes for good, in ``coverlake`` below Spark's own warehouse.
    """
    warehouse = Warehouse(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/coverlake"
    )
    refresh_silver(
        warehouse, warehouse.folder("export"), book=Book.from_folder(spark, data_dir)
    )

    view_df = spark.newSession().sql("SELECT * FROM silver.Final")
    column_stats = (
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            (total(name) if data_type in ("int", "double") else F.lit(None)).alias(
                "value_total"
            ),
        )
        for column_no, (name, data_type) in enumerate(view_df.dtypes, start=1)
    )
    profile_df = view_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    return spark.createDataFrame(profile_df.toArrow())


def silver_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as CSV and read it back as a downstream consumer would."""
    folder = f"{new_scratch_folder(spark)}/export"
    export_csv(Book.from_folder(spark, data_dir).silver(), folder)
    return read_export(spark, folder, SILVER_SCHEMA)


def full_refresh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and silver from the archived delivery, and return the published table."""
    warehouse = Warehouse.scratch(spark)
    paths = unpack_delivery(warehouse, data_dir, *BRONZE_SCHEMAS)
    refresh_all(warehouse, paths, warehouse.folder("export"))
    return warehouse.read(SILVER_TABLE)
