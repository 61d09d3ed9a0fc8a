"""Split a stored feed into consecutive batches, and find the days that a batch covers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_number(df: DataFrame, sort_key: Column, n_batches: int) -> Column:
    """Assign rows to ``n_batches`` similarly sized batches, numbered from 0 by numeric ``sort_key``.

    Rows with equal keys go to the same batch, and rows with a null key go to the first.
    """
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return sum(
        (F.when(sort_key > bound, 1).otherwise(0) for bound in bounds or []), F.lit(0)
    )


def split_into_batches(
    df: DataFrame, sort_key: Column, n_batches: int
) -> list[DataFrame]:
    """Return one DataFrame per batch assigned by :func:`batch_number`, in order."""
    batch_no = batch_number(df, sort_key, n_batches)
    return [df.filter(batch_no == i) for i in range(n_batches)]


def arrival_second() -> Column:
    """Return the daily feed's ``received_at`` as seconds since the Unix epoch."""
    return (F.col("received_at") - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "long"
    )


def split_by_arrival(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the daily feed into batches by arrival time."""
    return split_into_batches(feed, arrival_second(), n_batches)


def epoch_day(timestamp: Column) -> Column:
    """Convert a date or timestamp to days since the Unix epoch."""
    return F.unix_date(timestamp.cast("date"))


def collect_distinct_days(batch: DataFrame, timestamp: Column) -> list[int]:
    """Collect a batch's distinct :func:`epoch_day` values. The date range bounds the result size."""
    return batch.agg(F.collect_set(epoch_day(timestamp))).first()[0]
