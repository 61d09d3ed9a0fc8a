"""Individual silver build steps, run in isolation to trace their effect on each source row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.functions.dates import has_date_shape, read_repaired_date, repair_date
from coverlake.operators.conform import CLIENT, union_tables
from coverlake.operators.flags import SECURED
from coverlake.operators.rates import (
    RATE_KEY,
    price,
    price_at_latest_rate,
    build_rate_calendar,
)
from coverlake.plans.book import Book, with_enterprise_size


def date_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source1 onboarding date matches the ``yyyy-MM-dd`` format."""
    raw_df = Book.from_folder(spark, data_dir).table("source1")
    client_since = F.col("client_since")
    return raw_df.select(
        "row_id", client_since, has_date_shape(client_since).alias("is_valid")
    )


def date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed onboarding date with its repaired string and parsed date."""
    client_since = F.col("client_since")
    sources = Book.from_folder(spark, data_dir).sources(CLIENT, client_since)
    repair_columns = {
        "repaired_since": repair_date(client_since),
        "was_cut": repair_date(client_since) != client_since,
        "onboarding_date": read_repaired_date(client_since),
    }
    return (
        union_tables(sources)
        .filter(~has_date_shape(client_since))
        .withColumns(repair_columns)
    )


def conform_source1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform source1 rows to the typed position schema."""
    return Book.from_folder(spark, data_dir).conformed("source1", "row_id")


def conform_source2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform source2 rows to the typed position schema."""
    return Book.from_folder(spark, data_dir).conformed("source2")


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sources' positions, keeping duplicates and tagging each row with its origin."""
    return Book.from_folder(spark, data_dir).positions


def convert_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert source1 amounts to EUR at the same-day rate, leaving those without one unchanged."""
    book = Book.from_folder(spark, data_dir)
    return price(book.conformed("source1", "row_id"), book.rates).select(
        "row_id", "original_amount", *RATE_KEY, "exchange_rate", "amount_eur"
    )


def convert_with_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert source1 amounts at the latest rate as of their snapshot date, to cover weekends."""
    book = Book.from_folder(spark, data_dir)
    return price_at_latest_rate(book.conformed("source1", "row_id"), book.rates).select(
        "row_id", *RATE_KEY, "rate_date", "exchange_rate", "amount_eur"
    )


def fill_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each currency's rate for every calendar day and flag suspicious jumps."""
    return build_rate_calendar(Book.from_folder(spark, data_dir).rates)


def attach_secured_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the client's secured flag (true, false or unknown) for each source1 row."""
    book = Book.from_folder(spark, data_dir)
    return book.flags.attach(
        book.conformed("source1", "row_id").select("row_id", CLIENT)
    )


def classify_enterprise_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an enterprise size band to each source1 row."""
    classified_df = with_enterprise_size(conform_source1(spark, data_dir))
    return classified_df.select("row_id", "number_of_employees", "enterprise_size")


def allocate_secured_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the cap across source1 rows only, using ``row_id`` as the tie-breaker."""
    book = Book.from_folder(spark, data_dir)
    silver_df = book.to_silver(
        book.conformed("source1", "row_id"), tie_break=["row_id", "amount_eur"]
    )
    return silver_df.select(
        "row_id", "client_group", CLIENT, "amount_eur", SECURED, "secured_amount"
    )
