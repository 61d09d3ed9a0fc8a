"""SimHash fingerprints of sliding word windows, using only built-in expressions.

Each set bit of a word's hash increments one of the window's 64 counters. The counters are
bit-sliced: plane k is a long that holds bit k of each counter, so a few bitwise operations update
all 64. Windows that start at the same word are prefixes of each other and share their counters.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS_PER_METHOD = 12


def window_fingerprints(
    texts: DataFrame, sizes: Collection[int], stride: int
) -> DataFrame:
    """Return ``start``, ``size`` and ``fingerprint`` per window of ``words``, keeping other columns.

    Windows of all ``sizes`` start at every multiple of ``stride``; incomplete windows are dropped.
    A fingerprint bit is set if it is set in more than half of the word hashes.
    """
    keys = [name for name in texts.columns if name != "words"]
    starts = F.sequence(F.lit(0), F.size("hashes"), F.lit(stride))
    hashed = texts.select(
        *keys, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")
    )
    df = hashed.select("*", F.explode(starts).alias("start"))

    passthrough_cols, planes = df.columns, []
    for size in range(1, max(sizes) + 1):
        hash_expr = f"coalesce(get(hashes, start + {size - 1}), 0L) AS vote"
        plane_exprs = _increment_counters(planes)[: size.bit_length()]
        df = df.selectExpr("*", hash_expr).selectExpr(*passthrough_cols, *plane_exprs)
        planes = [f"plane{k}" for k in range(len(plane_exprs))]
        if size in sizes:
            df = df.selectExpr("*", f"{_exceeds(planes, size // 2)} AS window{size}")
            passthrough_cols = [*passthrough_cols, f"window{size}"]
        # Codegen emits a separate method per generator. A single method for all words would be too
        # large for the JVM to JIT-compile, and many times slower.
        if size % _WORDS_PER_METHOD == 0 or size == max(sizes):
            df = df.selectExpr("inline(array(struct(*)))")

    windows = ", ".join(
        f"struct({size} AS size, window{size} AS fingerprint)" for size in sizes
    )
    return (
        df.selectExpr(
            *keys, "start", "size(hashes) AS length", f"inline(array({windows}))"
        )
        .filter(F.col("start") + F.col("size") <= F.col("length"))
        .drop("length")
    )


def _increment_counters(planes: list[str]) -> list[str]:
    """Build SQL that adds ``vote`` to the counters, flipping each bit that the carry reaches."""
    carries = (" & ".join(["vote", *planes[:k]]) for k in range(len(planes) + 1))
    pairs = enumerate(zip([*planes, "0L"], carries))
    return [f"{plane} ^ ({carry}) AS plane{k}" for k, (plane, carry) in pairs]


def _exceeds(planes: list[str], threshold: int) -> str:
    """Build SQL for a bitmask of the counters above ``threshold``, comparing from the lowest bit."""
    mask = "0L"
    for k, plane in enumerate(planes):
        mask = f"({plane} {'&' if threshold >> k & 1 else '|'} {mask})"
    return mask
