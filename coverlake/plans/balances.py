"""The monthly close: average daily balances from the daily snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.functions.money import total
from coverlake.operators.conform import CLIENT
from coverlake.operators.rates import is_home_currency, price_at_latest_rate
from coverlake.plans.book import Book
from coverlake.sources.scratch import materialize


def _days_held() -> Column:
    """Return the dates from ``snapshot_date`` to ``next_date`` (exclusive) in either date's month.

    Intervening months have no position and aren't reported, so a gap yields at most 62 days.
    """
    start = F.col("snapshot_date")
    end = F.nvl(F.date_sub("next_date", 1), "snapshot_date")
    first_month_days = F.sequence(start, F.least(end, F.last_day(start)))
    final_month_start = F.trunc("next_date", "month")
    spans_months = (final_month_start > start) & (final_month_start <= end)
    combined_days = F.concat(first_month_days, F.sequence(final_month_start, end))
    return F.when(spans_months, combined_days).otherwise(first_month_days)


def monthly_average_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's average and closing balance in euros for every month with a position.

    Positions and rates are forward-filled over the calendar days from the client's first snapshot
    to its last. Days without an amount or a rate have no balance and are excluded from the average.
    """
    book = Book.from_folder(spark, data_dir)
    next_date = F.lead("snapshot_date").over(
        Window.partitionBy(CLIENT).orderBy("snapshot_date")
    )
    position_cols = CLIENT, "snapshot_date", "original_currency", "original_amount"
    positions = materialize(
        book.standing.select(*position_cols, next_date.alias("next_date"))
    )
    daily_positions = price_at_latest_rate(
        positions.withColumn("snapshot_date", F.explode(_days_held())), book.rates
    )
    rate = F.when(is_home_currency(), 1.0).otherwise(F.col("exchange_rate"))
    return (
        daily_positions.withColumn("balance", F.col("original_amount") * rate)
        .groupBy(CLIENT, F.trunc("snapshot_date", "month").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.count("balance").cast("int").alias("valued_days"),
            F.try_divide(total("balance"), F.count("balance")).alias("average_eur"),
            F.max_by("balance", "snapshot_date").alias("closing_eur"),
        )
    )
