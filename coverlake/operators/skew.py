"""Detect hot keys, which have too many rows for a single task.

Adaptive query execution splits skewed joins, but not skewed windows. Order-dependent operators use
this module to decide which keys to split. Detection affects their query plan, never their result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Key = Sequence[Column | str]

MIN_ROWS_SETTING = "spark.coverlake.hotKeyMinRows"
DEFAULT_MIN_ROWS = 50_000

_KEYS_PER_TASK = 2
_SAMPLED_ROWS_AT_MINIMUM = 100


@dataclass(frozen=True)
class HotKeys:
    """A set of hot keys, falsy when empty. ``matches`` is a predicate that selects their rows.

    ``all_rows`` is the estimated row count across all keys, or 0 if there are too few to estimate.
    """

    count: int
    matches: Column
    all_rows: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    @classmethod
    def everything(cls) -> "HotKeys":
        """Treat every key as hot, for data known to have very few distinct keys."""
        return cls(1, F.lit(True))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count that a key must exceed to be worth splitting."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def find_hot_keys(df: DataFrame, keys: Key) -> HotKeys:
    """Estimate which keys would fill more than half of an average shuffle partition.

    There can be at most twice as many hot keys as partitions. This triggers one small job, which
    reads only the key columns and counts a sample of them.
    """
    return find_hot_keys_by_level(df, [keys])[0]


def find_hot_keys_by_level(df: DataFrame, levels: Sequence[Key]) -> list[HotKeys]:
    """Like :func:`find_hot_keys`, but check several keys with the same first column in one job."""
    min_rows = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_MINIMUM / min_rows)
    max_hot_keys = _KEYS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    # An extra level with a constant key counts the whole sample, so it sorts first.
    key_hashes = [F.xxhash64(*keys) for keys in levels]
    first_col = levels[0][0]
    is_string = isinstance(first_col, str) and dict(df.dtypes)[first_col] == "string"
    prefix = F.col(first_col) if is_string else F.lit("")
    level_hashes = F.posexplode(F.array(*key_hashes, F.lit(0))).alias(
        "level", "fingerprint"
    )
    top_keys = (
        df.sample(fraction, seed=0)
        .select(prefix.alias("text"), level_hashes)
        .withColumn("text", F.when(F.col("level") < len(levels), F.col("text")))
        .groupBy("level", "fingerprint", "text")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > min_rows * fraction)
        .orderBy(F.desc("rows"))
        .take(max_hot_keys * len(levels) + 1)
    )
    hot_keys = [key for key in top_keys if key.rows * max_hot_keys > top_keys[0].rows]
    total_rows = round(top_keys[0].rows / fraction) if top_keys else 0

    def build_hot_keys(level: int, key_hash: Column) -> HotKeys:
        """Build one level's result. The redundant prefix filter enables pushdown, which a hash can't."""
        keys = [key for key in hot_keys if key.level == level]
        prefixes = {key.text for key in keys}
        has_prefix = prefix.isin(sorted(prefixes - {None})) | (
            prefix.isNull() & F.lit(None in prefixes)
        )
        matches = has_prefix & key_hash.isin([key.fingerprint for key in keys])
        return HotKeys(len(keys), matches, total_rows)

    return list(starmap(build_hot_keys, enumerate(key_hashes)))
