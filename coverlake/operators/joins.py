"""Joins that tolerate skewed keys.

A table is broadcast only after a size check. Larger tables use a shuffle join, written so that
adaptive query execution (AQE) can split skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    NumericType,
    ShortType,
    StringType,
    StructType,
)

from coverlake.operators.skew import find_hot_keys
from coverlake.sources import files
from coverlake.sources.scratch import materialize

BROADCAST_SETTING = "spark.coverlake.broadcastMaxBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024**2

# Overhead per entry and minimum size per value in a broadcast hash table.
_ENTRY_BYTES = 80
_SLOT_BYTES = 8

_MEASURED_BYTES_PER_TASK = 1024**2

# Each shift selects a group of a hash's high bits, which sets one bit in its Bloom filter word.
_FILTER_SHIFTS = (40, 46, 52, 58)
_HASHES_PER_WORD = 2


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` as a broadcast table, in bytes. Triggers a Spark job."""
    column_sizes = (
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return df.agg(F.sum(sum(column_sizes, F.lit(_ENTRY_BYTES)))).collect()[0][0] or 0


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StructType):
        num_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, ShortType):
        # Two bytes plus one null bit per element.
        num_bytes = F.ceil(F.array_size(value) * (2 + 1 / 8)).cast("int")
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        num_bytes = F.array_size(value) * _estimate_value_bytes(
            value, dtype.elementType
        )
    elif isinstance(dtype, ArrayType):
        num_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        num_bytes = F.octet_length(value)
    else:
        return 3 * _SLOT_BYTES if isinstance(dtype, DecimalType) else _SLOT_BYTES
    return F.nvl(F.lit(num_bytes), F.lit(0)) + 3 * _SLOT_BYTES


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a file-backed DataFrame fits ``spark.coverlake.broadcastMaxBytes`` in memory.

    Compressed file size is a poor proxy for memory use, so the rows are measured unless the files
    alone exceed the limit. To broadcast a small result derived from large files, materialize it first.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    limit, file_bytes = get_broadcast_limit(spark), 0
    for path in paths:
        file_bytes += files.size_in_bytes(spark, unquote(path))
        if file_bytes > limit:
            return False
    num_partitions = file_bytes // _MEASURED_BYTES_PER_TASK + 1
    return (
        bool(paths) and estimate_broadcast_bytes(df.coalesce(num_partitions)) <= limit
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if :func:`can_broadcast` allows it, else a sort-merge join if file-backed.

    Without the merge hint, Spark would automatically broadcast a table whose files are small.
    """
    if can_broadcast(df):
        return F.broadcast(df)
    return df.hint("merge") if df.inputFiles() else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is expected to be small, and hint a broadcast if it fits."""
    return broadcast_if_small(materialize(df))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns of ``left``.

    Null-safe equality also gives the join its own shuffles, which AQE needs to split a skewed
    partition. It won't split a shuffle that a join shares with an aggregation.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table to ``df``.

    Null keys never match, unmatched rows get nulls, and a row with several matches is repeated
    for each. :func:`broadcast_if_small` chooses the join strategy.
    """
    return join_null_safe(
        df, broadcast_if_small(lookup).dropna(subset=list(keys)), keys, "left"
    )


def apply_bloom_filter(df: DataFrame, build_df: DataFrame, hash_col: str) -> DataFrame:
    """Keep rows whose 64-bit hash in ``hash_col`` occurs in ``build_df``, plus some false positives.

    The hashes are broadcast as a Bloom filter, so ``df`` is never shuffled however many there are.
    The false positive rate rises once the filter reaches the broadcast limit.
    """
    max_words = get_broadcast_limit(df.sparkSession) // (_ENTRY_BYTES + 2 * _SLOT_BYTES)
    if not max_words:
        return df
    word_index = F.pmod(
        hash_col, F.lit(min(build_df.count() // _HASHES_PER_WORD + 1, max_words))
    )
    bit_offsets = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in _FILTER_SHIFTS
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, offset) for offset in bit_offsets),
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = [
        word_index == F.col("_word"),
        F.col("_bits").bitwiseAND(mask) == mask,
    ]
    return df.join(F.broadcast(materialize(bloom_filter)), might_contain, "left_semi")


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Like :func:`join_lookup`, for a materialized lookup and a ``df`` that is cheap to read twice.

    AQE measures skew in compressed bytes and can miss a hot key with narrow rows. So if the lookup
    is too large to broadcast, hot keys are salted with a hash of the ``spread_by`` column, and
    their lookup rows are replicated for every salt value.
    """
    lookup = lookup.dropna(subset=[key])
    if can_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), [key], how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(find_hot_keys(df, [key]).matches, num_partitions).otherwise(1)
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted, replicated.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def build_as_of_lookup(
    df: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Build a lookup of the latest event on or before each date, for each key and date in ``df``.

    ``events`` must have at most one row per key and date. Both sides are unioned into one timeline
    per key, whose size depends on the number of dates rather than the key's row count. The result
    is materialized so that :func:`join_lookup` can check its size.
    """
    value_cols = [name for name in events.columns if name not in (*keys, date_col)]
    probe_keys = join_null_safe(
        df.select(*keys, date_col), events, keys, "left_semi"
    ).distinct()
    timeline = events.select(
        *keys, date_col, F.struct(*value_cols).alias("_event")
    ).unionByName(probe_keys, allowMissingColumns=True)
    is_probe = F.col("_event").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return materialize(
        timeline.withColumn(
            "_latest", F.last("_event", ignorenulls=True).over(running_window)
        )
        .filter(is_probe & F.col("_latest").isNotNull())
        .select(*keys, date_col, "_latest.*")
    )
