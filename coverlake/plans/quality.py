"""Data quality checks for malformed, duplicate, inconsistent and outlying source records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.codes import concat_matching_names
from coverlake.functions.dates import read_repaired_date, text_shape
from coverlake.functions.money import to_exact, exceeds, percent_of
from coverlake.functions.parsing import is_malformed, parse_as, read_date
from coverlake.operators.conform import (
    CLIENT,
    CLIENT_DAY_KEY,
    COMMON_MAPPING,
    POSITION_COLUMNS,
    union_tables,
)
from coverlake.operators.joins import join_null_safe, materialize_lookup
from coverlake.operators.latest import ARRIVAL_ORDER, filter_valid_keys, latest_per_key
from coverlake.operators.statistics import count_where, stratified_sample, value_counts
from coverlake.plans.book import SOURCES, Book, with_enterprise_size
from coverlake.plans.bronze import BRONZE_SCHEMAS
from coverlake.plans.silver import RowCountMismatchError
from coverlake.sources.scratch import materialize
from coverlake.sources.tables import Schema, table_path
from coverlake.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quality.quarantined_rows"
ACCEPTED_TABLE = "quality.accepted_rows"

# Raw columns required for enrichment, and the types they must parse as.
REQUIRED_COLUMNS = {
    "client_group": "string",
    "client_number": "int",
    "client_amount": "double",
    "currency": "string",
    "snapshot_date": "date",
}
# Columns expected to match across both source systems.
RECONCILIATION_COLUMNS = (
    "client_group",
    "original_amount",
    "original_currency",
    "number_of_employees",
    "onboarding_date",
)
# Outlier threshold as a factor of the median, and the minimum number of days for that median.
OUTLIER_FACTOR = 10
MIN_SERIES_LENGTH = 5
# A daily row is late if it is received more than this many days after its snapshot date.
DEADLINE_DAYS = 3


def compare_schema(df: DataFrame, expected_schema: Schema) -> DataFrame:
    """Compare expected and actual types per column, counting strings that would fail to parse."""
    actual_schema = dict(df.dtypes)

    def check_column(name: str) -> Column:
        expected = expected_schema.get(name)
        actual = actual_schema.get(name)
        needs_cast = actual == "string" and expected not in (None, "string")
        malformed_count = (
            F.count_if(is_malformed(F.col(name), expected)) if needs_cast else F.lit(0)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(expected).cast("string").alias("expected_type"),
            F.lit(actual).cast("string").alias("actual_type"),
            F.lit(expected == actual).alias("type_ok"),
            malformed_count.cast("bigint").alias("lost_values"),
        )

    findings = F.array(
        [check_column(name) for name in {**expected_schema, **actual_schema}]
    )
    return df.agg(findings.alias("findings")).select(F.inline("findings"))


def bronze_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the input tables against the bronze schemas for type mismatches and failed casts."""
    findings = {
        name: compare_schema(spark.read.parquet(table_path(data_dir, name)), schema)
        for name, schema in BRONZE_SCHEMAS.items()
    }
    return union_tables(findings, "table_name")


def quarantine(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Write each raw row intact to the accepted or quarantine table, and return the latter."""
    raw_df = union_tables(sources, allow_missing=True)
    failed_columns = concat_matching_names(
        {
            name: parse_as(F.nullif(name, F.lit("")), data_type).isNull()
            for name, data_type in REQUIRED_COLUMNS.items()
        }
    )
    tables = warehouse.replace_all(
        {
            ACCEPTED_TABLE: raw_df.filter(failed_columns == ""),
            QUARANTINE_TABLE: raw_df.filter(failed_columns != "").withColumn(
                "failed_columns", failed_columns
            ),
        }
    )
    expected = raw_df.count()
    actual = sum(df.count() for df in tables.values())
    if actual != expected:
        raise RowCountMismatchError(
            f"{actual} rows were accepted or quarantined out of {expected}"
        )
    return tables[QUARANTINE_TABLE]


def quarantine_unreadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with missing or unparseable required values, listing the failed columns."""
    quarantined_df = quarantine(
        Warehouse.scratch(spark), Book.from_folder(spark, data_dir).sources()
    )
    return quarantined_df.select("origin", *REQUIRED_COLUMNS, "failed_columns")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and unparseable values for each raw column of both sources.

    Each distinct value is parsed only once.
    """
    sources = Book.from_folder(spark, data_dir).sources()
    string_dfs = {source: raw_df.drop("row_id") for source, raw_df in sources.items()}
    value = F.col("value")
    parses_to_null = F.coalesce(
        *(
            F.when(F.col("column_name") == field.name, field.read(value).isNull())
            for field in COMMON_MAPPING.values()
            if field.read
        )
    )
    frequency_order = F.when(value.isNotNull(), F.struct(-F.col("count"), value))
    return (
        value_counts(string_dfs)
        .groupBy("origin", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.min(frequency_order)["value"].alias("top_value"),
            count_where(value.isNotNull() & parses_to_null).alias("unreadable_count"),
        )
    )


def date_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile onboarding date formats, counting parseable values before and after repair."""
    client_since = F.col("client_since")
    return (
        union_tables(Book.from_folder(spark, data_dir).sources(client_since))
        .groupBy("origin", client_since)
        .count()
        .groupBy("origin", text_shape(client_since).alias("shape"))
        .agg(
            F.sum("count").alias("row_count"),
            count_where(read_date(client_since).isNotNull()).alias("readable_before"),
            count_where(read_repaired_date(client_since).isNotNull()).alias(
                "readable_after"
            ),
            F.min(client_since).alias("example"),
        )
    )


def repeated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate positions per client and day, each of which counts against the cap.

    A plain count finds the duplicate keys first, so the two distinct counts run only on their rows.
    """
    book = Book.from_folder(spark, data_dir)
    raw_client_number = F.col(CLIENT).alias("spelling")
    positions_df = union_tables(
        {source: book.conformed(source, raw_client_number) for source in SOURCES}
    )
    duplicate_keys_df = (
        filter_valid_keys(positions_df)
        .groupBy(*CLIENT_DAY_KEY)
        .count()
        .filter(F.col("count") > 1)
    )
    version = F.struct("client_group", "original_amount", "original_currency")
    return (
        join_null_safe(
            positions_df,
            materialize_lookup(duplicate_keys_df),
            CLIENT_DAY_KEY,
            "left_semi",
        )
        .groupBy(*CLIENT_DAY_KEY)
        .agg(
            F.count("*").alias("position_count"),
            F.count_if(F.col("origin") == "source1").alias("source1_count"),
            F.count_distinct(version).alias("version_count"),
            F.count_distinct("spelling").alias("spelling_count"),
        )
    )


def cross_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest positions of clients in both sources and list the mismatched columns."""
    book = Book.from_folder(spark, data_dir)
    order_columns = ["snapshot_date", "source_system", *RECONCILIATION_COLUMNS]
    source1_df, source2_df = (
        latest_per_key(book.conformed(source), [CLIENT], order_columns).select(
            CLIENT, F.struct(*RECONCILIATION_COLUMNS).alias(source)
        )
        for source in SOURCES
    )
    left, right = (F.col(source) for source in SOURCES)
    mismatches = concat_matching_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in RECONCILIATION_COLUMNS}
    )
    return source1_df.join(source2_df.hint("merge"), CLIENT).select(
        CLIENT,
        left["client_group"].alias("group1"),
        right["client_group"].alias("group2"),
        left["original_amount"].alias("amount1"),
        right["original_amount"].alias("amount2"),
        mismatches.alias("differing"),
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily amounts more than a factor of ten from the client's median in that currency.

    A window partition has one effective position per day, so the number of days bounds its size.
    """
    window = Window.partitionBy(CLIENT, "original_currency")
    amount = F.col("original_amount")
    median = F.col("median_amount")
    window_stats = {
        "median_amount": F.median(amount).over(window),
        "days": F.count("*").over(window),
    }
    threshold = percent_of(to_exact(F.least(amount, median)), 100 * OUTLIER_FACTOR)
    is_outlier = exceeds(to_exact(F.greatest(amount, median)), threshold)
    return (
        Book.from_folder(spark, data_dir)
        .standing.filter(amount > 0)
        .withColumns(window_stats)
        .filter((F.col("days") >= MIN_SERIES_LENGTH) & is_outlier)
        .select(
            "row_id", *CLIENT_DAY_KEY, amount, median, (amount / median).alias("ratio")
        )
    )


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each daily snapshot's delivery latency, to show how long to wait before using one.

    A position is resent if it was redelivered unchanged, and revised if its values changed.
    ``days_to_settle`` is the delay of the last row that added or changed a position.
    """
    arrival = F.col("arrival")
    first_delay = F.col("first_delay")
    arrivals_df = materialize(
        filter_valid_keys(Book.from_folder(spark, data_dir).daily).select(
            *CLIENT_DAY_KEY,
            F.struct(*ARRIVAL_ORDER).alias("arrival"),
            F.datediff(F.col("received_at").cast("date"), "snapshot_date").alias(
                "delay"
            ),
            F.struct(*POSITION_COLUMNS).alias("content"),
        )
    )
    # A position is final from the first row after the last one that differs from its final values.
    latest_first = Window.partitionBy(*CLIENT_DAY_KEY).orderBy(F.desc("last_differing"))
    revised_df = (
        arrivals_df.groupBy(*CLIENT_DAY_KEY, "content")
        .agg(F.max(arrival).alias("last_differing"))
        .withColumn("place", F.row_number().over(latest_first))
        .filter(F.col("place") == 2)
        .select(*CLIENT_DAY_KEY, "last_differing")
    )
    is_final = F.isnull("last_differing") | (arrival > F.col("last_differing"))
    return (
        join_null_safe(
            arrivals_df, materialize_lookup(revised_df), CLIENT_DAY_KEY, "left"
        )
        .groupBy(*CLIENT_DAY_KEY)
        .agg(
            F.min("delay").alias("first_delay"),
            F.min(F.when(is_final, F.col("delay"))).alias("last_delay"),
            (F.count("*") > 1).alias("came_again"),
            (F.count("last_differing") > 0).alias("was_revised"),
        )
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("client_count"),
            F.avg((first_delay <= 1).cast("int")).alias("next_day_share"),
            F.avg((first_delay <= DEADLINE_DAYS).cast("int")).alias("on_time_share"),
            F.count_if(F.col("came_again") & ~F.col("was_revised")).alias(
                "resent_count"
            ),
            F.count_if("was_revised").alias("revised_count"),
            F.max("last_delay").alias("days_to_settle"),
        )
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic 1% sample of source1, stratified by currency and enterprise size."""
    strata = ["original_currency", "enterprise_size"]
    positions_df = with_enterprise_size(
        Book.from_folder(spark, data_dir).conformed("source1", "row_id")
    )
    return stratified_sample(
        positions_df.select("row_id", *strata), strata, "row_id", 100, seed
    )
