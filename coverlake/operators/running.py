"""Running totals over groups of any size.

A window function processes each group in a single task. To avoid that, large groups are first split
into ordered slices. Each slice is summed independently, starting from an offset: an extra row that
holds the total of the preceding slices. The offsets come from an aggregation and are unioned with
the data, so the data is still shuffled only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coverlake.functions.money import EXACT_TYPE, sum_exact_values
from coverlake.operators.skew import HotKeys, get_hot_key_threshold
from coverlake.sources.scratch import materialize

SLICE = "_slice"
"""The slice ID column, which orders a group's slices. It is null for groups that aren't split."""

_NUMBERS_PER_RANGE = 1 << 16
_NULL_SENTINEL = -(1 << 32)


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def all_rows(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame that shares its sort with the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def nulls_lowest(column: str) -> Column:
    """Cast a 32-bit integer column to long, replacing nulls with a sentinel that sorts first."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_NULL_SENTINEL))


def range_start(column: str, width: int = _NUMBERS_PER_RANGE) -> Column:
    """Round an integer column down to a multiple of ``width``, which must be a power of two."""
    return nulls_lowest(column).bitwiseAND(-width)


def slice_by_number(df: DataFrame, hot_keys: HotKeys, column: str) -> DataFrame:
    """Slice hot groups by ranges of a 32-bit integer column that is unique within each group.

    This gives at most 65,536 rows per slice and 65,537 slices per group.
    """
    return (
        df.withColumn(SLICE, F.when(hot_keys.matches, range_start(column)))
        if hot_keys
        else df
    )


def slice_by_order(
    df: DataFrame,
    hot_keys: HotKeys,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Slice hot groups evenly by any sort order, splitting ties across slices if needed.

    The rows of hot keys are globally sorted and numbered. Spark samples the data to choose range
    partition boundaries, so the sliced rows are materialized to keep their slice IDs stable.
    """
    if not hot_keys:
        return df
    row_id = F.monotonically_increasing_id()
    sliced = (
        df.filter(hot_keys.matches)
        .withColumn(SLICE, F.spark_partition_id())
        .orderBy(*group_cols, *order_by, SLICE)
        .withColumn(SLICE, F.floor(row_id / get_hot_key_threshold(df.sparkSession)))
    )
    return df.filter(~hot_keys.matches).unionByName(
        materialize(sliced), allowMissingColumns=True
    )


def _sum(df: DataFrame, column: str, frame: WindowSpec | None = None) -> Column:
    """Sum a column of ``EXACT_TYPE`` or long values, optionally over a window frame."""
    if df.schema[column].dataType.simpleString() == EXACT_TYPE:
        return sum_exact_values(column, frame)
    return F.sum(column) if frame is None else F.sum(column).over(frame)


def compute_slice_offsets(
    df: DataFrame, group_cols: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Return one row per slice, with each amount summed over the group's preceding slices.

    ``<amount>_closing`` includes the slice itself and ``<amount>_of_group`` covers the whole group.
    """
    window = Window.partitionBy(*group_cols).orderBy(SLICE)
    frames = {
        "": preceding_rows(window),
        "_closing": window,
        "_of_group": all_rows(window),
    }
    totals = [
        _sum(df, name, frame).alias(name + suffix)
        for name in amount_cols
        for suffix, frame in frames.items()
    ]
    return (
        df.groupBy(*group_cols, SLICE)
        .agg(*(_sum(df, name).alias(name) for name in amount_cols))
        .select(*group_cols, SLICE, *totals)
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add three sums per amount column, computed within each group in the given order.

    ``<amount>_before`` covers the preceding rows, ``<amount>_through`` includes the current row, and
    ``<amount>_overall`` covers the whole group. Each is null if there are no values to sum, and
    Spark prunes those that are unused. Slice the input first if a group can be large.
    """
    is_sliced = SLICE in df.columns
    input_cols = [name for name in df.columns if name != SLICE]
    if is_sliced:
        sliced = df.filter(F.col(SLICE).isNotNull())
        offsets = compute_slice_offsets(sliced, group_cols, amount_cols).withColumn(
            "_opens", F.lit(True)
        )
        df = df.unionByName(offsets, allowMissingColumns=True)
        group_cols = [*group_cols, SLICE]
        order_by = [F.desc("_opens"), *order_by]

    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {}
    for name in amount_cols:
        group_total = _sum(df, name, all_rows(window))
        if is_sliced:
            group_total = F.coalesce(
                F.first(f"{name}_of_group").over(all_rows(window)), group_total
            )
        totals[f"{name}_before"] = _sum(df, name, preceding_rows(window))
        totals[f"{name}_through"] = _sum(df, name, running_window)
        totals[f"{name}_overall"] = group_total

    result = df.withColumns(totals)
    return (result.filter(F.col("_opens").isNull()) if is_sliced else result).select(
        *input_cols, *totals
    )
