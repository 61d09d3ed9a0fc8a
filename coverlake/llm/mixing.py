"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the
document. Sampling therefore needs no random state and is deterministic across partitionings and
task retries. A single sort on a second hash shuffles all copies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.tables import text_digest
from coverlake.operators.joins import broadcast_if_small, join_null_safe
from coverlake.sources.scratch import materialize

COPY = "copy"
SHUFFLE_KEY = "shuffle_key"

# Beyond this many standard deviations from the mean, the tail mass is below double precision.
_TAIL_STDDEVS = 9
_COPIES_PER_TASK = 1_000


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    size: Column | None = None,
    total: float | None = None,
) -> DataFrame:
    """Return one row per ``source`` with its ``size``, ``target_share`` and ``rate``.

    A source's size is its document count, or the sum of the ``size`` expression with nulls as 0.
    ``total`` is the target size of the mix and defaults to the corpus size. ``weights`` are
    normalised over sources with a positive size; empty or unlisted sources get 0. Without
    ``weights``, each source is weighted by its size to the power 1 / ``temperature``. A null
    source is treated as its own group.
    """
    if temperature <= 0 or any(not weight >= 0 for weight in (weights or {}).values()):
        raise ValueError("The temperature must be positive, and no weight negative.")
    row_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    source_sizes = documents.groupBy("source").agg(
        F.sum(row_size).cast("double").alias("size")
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = documents.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        weight = F.nvl(F.when(F.col("size") > 0, F.col("weight")), F.lit(0.0))
        weighted = join_null_safe(
            source_sizes, source_weights, ["source"], "left"
        ).withColumn("weight", weight)

    weighted = materialize(weighted)
    corpus_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    target_share = F.col("weight") / (total_weight or 1)
    rate = F.try_divide(
        target_share * (corpus_size if total is None else total), "size"
    )
    return weighted.select(
        "source",
        "size",
        target_share.alias("target_share"),
        F.nvl(rate, F.lit(0.0)).alias("rate"),
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Upsample or downsample documents at the ``rate`` of their ``source``, then shuffle them.

    Keeps the input columns and adds a zero-based ``copy`` index and the ``shuffle_key`` used for
    sorting, replacing any columns with those names. Sources without a rate are dropped. Sampling
    is keyed on ``doc_id`` and ``text``, including nulls, so rows of a source that match on both
    get the same number of copies. Empty input produces empty output.
    """
    rows = documents.drop(COPY, SHUFFLE_KEY)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_digest()), 11)
        / 2.0**53
    )
    packed = rows.select(
        "source", F.struct("*").alias("document"), uniform.alias("uniform")
    )
    copy_counts = join_null_safe(
        packed, broadcast_if_small(rates.select("source", "rate")), ["source"]
    ).select(
        "document", poisson_quantile(F.col("uniform"), F.col("rate")).alias("copies")
    )
    is_heavy = not rates.filter(F.col("rate") > _COPIES_PER_TASK).isEmpty()
    return _explode_copies(copy_counts, seed, is_heavy).orderBy(SHUFFLE_KEY, COPY)


def with_shuffle_keys(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Recompute ``copy`` and ``shuffle_key`` for a mix that was written without them.

    Sorting by the key restores the mix's row order, which is not preserved when reading its files.
    """
    rows = mixed.drop(COPY, SHUFFLE_KEY).select(F.struct("*").alias("document"))
    copy_counts = rows.groupBy("document").agg(F.count("*").alias("copies"))
    skewed_ids = (
        mixed.groupBy("doc_id").count().filter(F.col("count") > _COPIES_PER_TASK)
    )
    return _explode_copies(copy_counts, seed, is_heavy=not skewed_ids.isEmpty())


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Masses are computed relative to that of the lowest plausible count, to avoid underflow.
    """
    tail_width = _TAIL_STDDEVS * (F.sqrt(mean) + 1)
    min_count = F.greatest(F.floor(mean - tail_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(mean + tail_width))

    def accumulate_mass(initial: Column) -> Column:
        """Add each mass to a running total and count the steps where the total is at most 0."""

        def merge(acc: Column, count: Column) -> Column:
            running_total = acc.balance + acc.mass
            num_steps = acc.passed + (running_total <= 0).cast("int")
            return _state(acc.mass * mean / (count + 1), running_total, num_steps)

        return F.aggregate(counts, _state(F.lit(1.0), initial, F.lit(0)), merge)

    return (
        min_count
        + accumulate_mass(-probability * accumulate_mass(F.lit(0.0)).balance).passed
    )


def _state(mass: Column, running_total: Column, num_steps: Column) -> Column:
    return F.struct(
        mass.alias("mass"), running_total.alias("balance"), num_steps.alias("passed")
    )


def _explode_copies(copy_counts: DataFrame, seed: int, is_heavy: bool) -> DataFrame:
    """Explode to one row per copy. If ``is_heavy``, repartition copy ranges first to avoid skew."""
    range_ends = F.sequence("copies", F.lit(0), F.lit(-_COPIES_PER_TASK))
    ranges = copy_counts.select("document", F.explode(range_ends).alias("stop")).filter(
        F.col("stop") > 0
    )
    if is_heavy:
        num_partitions = int(
            copy_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        ranges = ranges.repartition(num_partitions, "document.doc_id", "stop")
    copy_indices = F.sequence(
        F.greatest(F.col("stop") - _COPIES_PER_TASK, F.lit(0)), F.col("stop") - 1
    )
    copies = ranges.select("document", F.explode(copy_indices).alias(COPY)).select(
        "document.*", COPY
    )
    return copies.withColumn(
        SHUFFLE_KEY, F.xxhash64(F.lit(seed), "doc_id", text_digest(), COPY)
    )
