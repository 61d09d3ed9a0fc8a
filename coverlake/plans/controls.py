"""Data quality checks for the silver build: lookup misses, join fan-out and their impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.codes import decode_indicator
from coverlake.functions.money import total
from coverlake.operators.conform import CLIENT, union_tables
from coverlake.operators.flags import SECURED, filter_valid_clients
from coverlake.operators.joins import join_null_safe, join_lookup
from coverlake.operators.rates import RATE_KEY, is_home_currency, normalize_rates
from coverlake.plans.book import SILVER_SCHEMA, Book
from coverlake.plans.silver import SILVER_TABLE
from coverlake.sources.export import read_export
from coverlake.sources.warehouse import Warehouse


def _with_join_fanout(book: Book) -> DataFrame:
    """Return the positions with ``copies``, the number of rows each yields after both lookups."""
    rate_counts = (
        normalize_rates(book.rates).groupBy(*RATE_KEY).agg(F.count("*").alias("rates"))
    )
    joined = join_lookup(
        book.flags.attach_text_count(book.positions), rate_counts, RATE_KEY
    )
    rate_fanout = F.nvl("rates", F.lit(1))
    flag_fanout = F.greatest("indicator_texts", F.lit(1))
    return joined.withColumn("copies", rate_fanout * flag_fanout)


def reconcile(book: Book, silver: DataFrame) -> DataFrame:
    """Reconcile row counts and original amounts per currency between a book's sources and silver.

    A currency is ``balanced`` if its row counts match, which detects both dropped rows and fan-out.
    """

    def aggregate_by_currency(
        df: DataFrame, prefix: str, *extra_aggregates: Column
    ) -> DataFrame:
        row_count = F.count("*").alias(f"{prefix}_rows")
        amount_total = total("original_amount").alias(f"{prefix}_total")
        return df.groupBy("original_currency").agg(
            row_count, amount_total, *extra_aggregates
        )

    fanout_count = F.count_if(F.col("copies") > 1).alias("multiplied_positions")
    source_totals = aggregate_by_currency(
        _with_join_fanout(book), "input", fanout_count
    )
    return (
        join_null_safe(
            source_totals,
            aggregate_by_currency(silver, "silver"),
            ["original_currency"],
            "left",
        )
        .fillna({"silver_rows": 0})
        .select(
            *source_totals.columns[:-1],
            "silver_rows",
            "silver_total",
            "multiplied_positions",
            (F.col("silver_rows") == F.col("input_rows")).alias("balanced"),
        )
    )


def amount_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver rows and reconcile them with the sources per currency."""
    book = Book.from_folder(spark, data_dir)
    return reconcile(book, book.silver())


def _find_duplicate_keys(
    lookup: DataFrame, keys: list[str], value_column: str
) -> DataFrame:
    return (
        lookup.dropna(subset=keys)
        .groupBy(*keys, value_column)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("value_count"))
        .filter(F.col("row_count") > 1)
    )


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lookup keys and whether they cause join fan-out in silver.

    Duplicate rate keys always do. Duplicate indicator keys only do if their values differ, because
    identical rows are deduplicated on load.
    """
    book = Book.from_folder(spark, data_dir)
    duplicate_rates = _find_duplicate_keys(
        normalize_rates(book.rates), list(RATE_KEY), "exchange_rate"
    ).withColumns({"origin": F.lit("exchange_rates"), "multiplies_rows": F.lit(True)})
    flags = filter_valid_clients(book.table("secured_flags"))
    duplicate_flags = _find_duplicate_keys(flags, [CLIENT], SECURED).withColumns(
        {"origin": F.lit("secured_flags"), "multiplies_rows": F.col("value_count") > 1}
    )
    return duplicate_rates.unionByName(
        duplicate_flags, allowMissingColumns=True
    ).select(
        "origin",
        F.col("original_currency").alias("currency"),
        "snapshot_date",
        CLIENT,
        "row_count",
        "value_count",
        "multiplies_rows",
    )


def missing_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign amounts that reach silver unconverted, per currency and day, with the reason."""
    book = Book.from_folder(spark, data_dir)
    foreign_totals = (
        book.positions.filter(~is_home_currency())
        .groupBy(*RATE_KEY)
        .agg(
            F.count("*").alias("position_count"),
            total("original_amount").alias("original_total"),
        )
    )
    rates = normalize_rates(book.rates)
    daily_counts = rates.groupBy(*RATE_KEY).agg(
        F.count("exchange_rate").alias("usable_rates")
    )
    currency_counts = rates.groupBy("original_currency").agg(
        F.count("*").alias("listings")
    )
    reason = (
        F.when(
            F.col("original_currency").isNull() | F.col("snapshot_date").isNull(),
            "no_key",
        )
        .when(F.col("listings").isNull(), "unknown_currency")
        .when(F.col("usable_rates").isNull(), "no_row_that_day")
        .when(F.col("usable_rates") == 0, "null_rate")
    )
    return (
        join_lookup(
            join_lookup(foreign_totals, daily_counts, RATE_KEY),
            currency_counts,
            ["original_currency"],
        )
        .select(*RATE_KEY, reason.alias("reason"), "position_count", "original_total")
        .dropna(subset=["reason"])
    )


def flag_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clients with a missing or undecodable indicator, and lookup rows with no position."""
    book = Book.from_folder(spark, data_dir)
    positions = filter_valid_clients(book.positions).select(CLIENT, "origin")
    flags = filter_valid_clients(book.table("secured_flags")).select(
        CLIENT, decode_indicator(F.col(SECURED)).isNotNull().alias("decodable")
    )
    position_count = F.count("origin")
    flag_count = F.count("decodable")
    gap_type = (
        F.when(flag_count == 0, "not_in_lookup")
        .when(position_count == 0, "no_position")
        .when(~F.bool_or("decodable"), "undecodable")
    )
    return (
        positions.unionByName(flags, allowMissingColumns=True)
        .groupBy(CLIENT)
        .agg(
            gap_type.alias("gap"),
            position_count.alias("position_count"),
            flag_count.alias("flag_rows"),
        )
        .dropna(subset=["gap"])
    )


def allocation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secured silver rows whose secured amount is null, negative or above ``amount_eur``."""
    secured_amount = F.col("secured_amount")
    finding = (
        F.when(secured_amount.isNull(), "missing")
        .when(secured_amount < 0, "negative")
        .when(secured_amount > F.greatest("amount_eur", F.lit(0.0)), "above_own_amount")
    )
    return (
        Book.from_folder(spark, data_dir)
        .silver()
        .filter(SECURED)
        .select("client_group", CLIENT, "snapshot_date", "amount_eur", secured_amount)
        .withColumn("finding", finding)
        .dropna(subset=["finding"])
    )


def compare_outputs(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Return row counts and totals per size band for the silver table and its CSV export."""
    outputs = {
        "silver_table": warehouse.read(SILVER_TABLE),
        "csv_export": read_export(warehouse.spark, export_dir, SILVER_SCHEMA),
    }
    return (
        union_tables(outputs, "output_name")
        .groupBy("output_name", "enterprise_size")
        .agg(
            F.count("*").alias("row_count"),
            total("amount_eur").alias("total_eur"),
            total("secured_amount").alias("total_secured"),
        )
    )
