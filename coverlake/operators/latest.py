"""Deduplicate to one row per key.

Spark optimizes a ``row_number() == 1`` filter into a window group limit that each task applies
before the shuffle. A hot key therefore shuffles one row per task and costs no more than any other.
Unlike aggregating over a struct, this also lets unused columns be pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.operators.conform import CLIENT_DAY_KEY

ARRIVAL_SCHEMA = {"received_at": "timestamp_ntz", "row_id": "bigint"}
ARRIVAL_ORDER = tuple(ARRIVAL_SCHEMA)
RECENCY_ORDER = ("snapshot_date", *ARRIVAL_ORDER)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def filter_valid_keys(positions: DataFrame) -> DataFrame:
    """Keep the positions that have both a client number and a snapshot date."""
    return positions.dropna(subset=list(CLIENT_DAY_KEY))


def deduplicate_positions(daily_positions: DataFrame) -> DataFrame:
    """Keep the most recently received position for each client and snapshot date."""
    return latest_per_key(
        filter_valid_keys(daily_positions), CLIENT_DAY_KEY, ARRIVAL_ORDER
    )
