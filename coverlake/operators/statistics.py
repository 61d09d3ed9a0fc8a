"""Exact order statistics, samples and column profiles that never load a whole group into one task."""

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from coverlake.operators.conform import union_tables
from coverlake.operators.joins import join_null_safe, materialize_lookup
from coverlake.operators.running import add_running_totals, slice_by_number
from coverlake.operators.sizing import estimate_num_partitions
from coverlake.operators.skew import HotKeys

_BUCKET_BITS = 14
_CELL_KEY = ("place", "value")

# Fraction of rows sampled to detect hot values, and the maximum number of hot values per column.
_HOT_SAMPLE_FRACTION = 0.01
_MAX_HOT_VALUES = 500
# Maximum distinct values that a scan task may aggregate, as a fraction of the cells in a bucket.
_SCAN_SHARE = 0.5


def integer_median(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of a 32-bit integer column for each group with non-null values.

    Rows are aggregated to a count per value, and cumulative counts then locate the median.
    """
    counts = df.dropna(subset=[column]).groupBy(*group_cols, column).count()
    sliced = slice_by_number(counts, HotKeys.everything(), column)
    cumulative = F.col("count_through")
    total = F.col("count_overall")
    return (
        add_running_totals(sliced, group_cols, [column], ["count"])
        .filter(
            (2 * cumulative >= total) & (2 * (cumulative - F.col("count")) <= total)
        )
        .groupBy(*group_cols)
        .agg(F.avg(column).alias("median"))
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    row_key: str,
    sampling_interval: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(n / sampling_interval)`` rows from each stratum of ``n`` rows.

    The rows with the lowest hashes of the unique ``row_key`` are selected, so the sample depends
    only on the data and the seed. Hashes are first bucketed by their leading bits and counted; only
    buckets that contribute to the sample are ranked, each independently. Adds ``stratum_rows`` and
    ``sample_weight``.
    """
    row_hash = F.xxhash64(F.lit(seed), row_key)
    bucket_key = [*strata, "_lot"]
    bucketed = df.withColumn("_lot", F.shiftright(row_hash, 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy(*strata)
    selected_buckets = (
        bucketed.groupBy(bucket_key)
        .count()
        .select(
            *bucket_key,
            F.sum("count").over(stratum_window).alias("stratum_rows"),
            (
                F.sum("count").over(stratum_window.orderBy("_lot")) - F.col("count")
            ).alias("_ahead"),
        )
        .withColumn("_quota", F.ceil(F.col("stratum_rows") / sampling_interval))
        .filter(F.col("_ahead") < F.col("_quota"))
    )
    rank = F.col("_ahead") + F.row_number().over(
        Window.partitionBy(bucket_key).orderBy(row_hash, row_key)
    )
    weight = F.col("stratum_rows") / F.col("_quota")
    return (
        join_null_safe(bucketed, materialize_lookup(selected_buckets), bucket_key)
        .withColumn("_place", rank)
        .filter(F.col("_place") <= F.col("_quota"))
        .select(*df.columns, "stratum_rows", weight.alias("sample_weight"))
    )


def value_counts(
    tables: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Count the occurrences of each ``value`` in each ``column_name`` of each table.

    Values are cast to strings. Every column gets an extra null row with ``count`` 0, so that the
    columns of empty tables also appear. A first pass computes column sketches, which affect where a
    value is aggregated but never its count.
    """
    return union_tables(
        {name: _count_cells(df) for name, df in tables.items()}, source_col
    )


def _count_cells(df: DataFrame) -> DataFrame:
    col_names = F.lit(df.columns)
    col_indices = range(len(df.columns))
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(col_names), F.lit(None), F.lit(0)
    )
    string_df = df.select([_as_text(*column) for column in df.dtypes]).toDF(
        *map(str, col_indices)
    )
    row_count, *sketches = _sketch_columns(string_df)
    if num_partitions := estimate_num_partitions(
        df.sparkSession, row_count * len(col_indices)
    ):
        counts = _count_in_buckets(string_df, sketches, row_count, num_partitions)
    else:
        counts = _unpivot_columns(string_df, col_indices).groupBy(*_CELL_KEY).count()
    named_counts = counts.select(
        col_names[F.col("place")].alias("column_name"), "value", "count"
    )
    return named_counts.union(placeholders)


def _sketch_columns(string_df: DataFrame) -> Row:
    """Return the row count, then each column's approximate cardinality and most frequent values.

    Values are hashed, so the sketches stay small regardless of string length.
    """
    hashes = {
        name: F.xxhash64(F.lit(index), name)
        for index, name in enumerate(string_df.columns)
    }
    hashed = string_df.withColumns(
        {**hashes, "_sampled": F.rand(seed=0) < _HOT_SAMPLE_FRACTION}
    )

    def build_sketch(index: int) -> Column:
        sampled = F.when(F.col("_sampled"), hashed[index])
        max_items = F.lit(_MAX_HOT_VALUES)
        return F.struct(
            F.lit(index).alias("place"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed[index])).alias("different"),
            F.call_function("approx_top_k", sampled, max_items, max_items).alias(
                "commonest"
            ),
        )

    return hashed.agg(F.count("*"), *map(build_sketch, range(len(hashes)))).first()


def _count_in_buckets(
    string_df: DataFrame, sketches: Sequence[Row], row_count: int, num_buckets: int
) -> DataFrame:
    """Count frequent values map-side, and hash-partition the rest into buckets before counting.

    Map-side aggregation covers as many of the lowest-cardinality columns as fit, plus the hot values
    of the others. Hash tables stay bounded, buckets are balanced, and no cell is shuffled twice.
    """
    rows_per_bucket = row_count / num_buckets
    max_distinct = _SCAN_SHARE * rows_per_bucket * len(sketches)
    sorted_sketches = sorted(sketches, key=lambda sketch: sketch.different)
    cumulative = accumulate(sketch.different for sketch in sorted_sketches)
    high_cardinality = {
        sketch.place
        for sketch, total in zip(sorted_sketches, cumulative)
        if total > max_distinct
    }
    low_cardinality = {sketch.place for sketch in sketches} - high_cardinality
    hot_hash_to_col = {
        value_hash: index
        for index in high_cardinality
        for value_hash, count in sketches[index].commonest
        if value_hash is not None and count > rows_per_bucket * _HOT_SAMPLE_FRACTION
    }

    is_rare = F.col("place").isin(high_cardinality) & ~F.xxhash64(*_CELL_KEY).isin(
        list(hot_hash_to_col)
    )
    frequent = _unpivot_columns(
        string_df, low_cardinality.union(hot_hash_to_col.values())
    ).filter(~is_rare)
    rare = (
        _unpivot_columns(string_df, high_cardinality)
        .filter(is_rare)
        .repartition(num_buckets, *_CELL_KEY)
    )
    return frequent.groupBy(*_CELL_KEY).count().union(rare.groupBy(*_CELL_KEY).count())


def _unpivot_columns(string_df: DataFrame, col_indices: Collection[int]) -> DataFrame:
    """Unpivot the columns at ``col_indices`` to one row per cell. Other columns aren't read."""
    if not col_indices:
        return _unpivot_columns(string_df.limit(0), [0])
    cells = string_df.unpivot([], [str(index) for index in col_indices], *_CELL_KEY)
    return cells.withColumn("place", F.col("place").cast("int"))


def _as_text(name: str, data_type: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0; they are equal but would cast to different strings.
    return (F.col(name) + 0.0 if data_type == "double" else F.col(name)).cast("string")


def count_where(condition: Column) -> Column:
    """Aggregate :func:`value_counts` output to count the cells whose ``value`` meets a condition."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
