"""Detect benchmark contamination in documents using only built-in DataFrame operations.

1. Compute SimHash fingerprints over sliding document windows of roughly the items' sizes.
2. Split each fingerprint into ``radius + 1`` blocks. Two fingerprints within the Hamming radius
   share at least one block, so equi-joins on the blocks find all such pairs (multi-index hashing).
3. Derive a candidate item position from each match and verify it by comparing the actual words.

Similarity is the weighted fraction of an item's distinct shingles that the document contains at
that position. Shingles are weighted by inverse frequency across items, which down-weights common
phrases. Words are lowercased runs of letters and digits.

The item index is broadcast, in as many partitions as its size requires, to avoid shuffling windows.
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.tables import DOCUMENT, document_key, anti_join_documents
from coverlake.llm.window_hashes import window_fingerprints
from coverlake.operators.joins import (
    get_broadcast_limit,
    join_null_safe,
    join_lookup,
    estimate_broadcast_bytes,
    materialize_lookup,
)
from coverlake.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 3

# Window sizes in words; odd to avoid SimHash ties. Longer items are covered by several windows.
_WINDOW_SIZES = [1, 3, 5, 7, 11, 15, 21, 27, 35, 45, 55, 63]
_MAX_STRIDE = 4
_MIN_PARTITION_BYTES = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return the best ``similarity`` and its ``start`` per matching ``document`` and ``item_id``.

    ``start`` is a zero-based word offset. Items with identical words are deduplicated to their
    smallest id. Items shorter than a shingle, including null or empty ones, never match, and nor do
    null or empty documents. Rows with the same ``doc_id`` and ``text`` count as one document, and
    other columns are ignored. The result is materialized, and is empty if either input is empty.
    """
    if not (0 < min_similarity <= 1 and shingle_words > 0 and 0 < radius < 16):
        raise ValueError(
            "Give a similarity in (0, 1], a shingle length, and a radius of 1 to 15."
        )
    items = materialize(
        benchmark.groupBy(_tokenize_words().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size("words") >= shingle_words)
        .withColumns({"item": F.xxhash64("words"), "item_words": F.size("words")})
    )
    item_shingles = materialize(_weighted_shingles(items, shingle_words))
    intact_words = _guaranteed_run_length(min_similarity, shingle_words).alias(
        "intact_words"
    )
    items = materialize(
        join_null_safe(
            items, item_shingles.select("item", intact_words).hint("merge"), ["item"]
        )
    )
    candidates = _find_candidate_positions(documents, items, shingle_words, radius)
    positions = F.collect_set(F.struct("item", "item_words", "start"))
    by_document = candidates.groupBy(DOCUMENT).agg(positions.alias("at"))

    # Inserted or deleted words shift the rest of an item, so pad the passage on both sides.
    padding = F.ceil(F.col("item_words") * (1 - min_similarity)).cast("int")
    passage_start = F.greatest(F.col("start") - padding, F.lit(0))
    passage = F.slice("words", passage_start + 1, F.col("item_words") + 2 * padding)
    passages = (
        documents.select(document_key(), "text")
        .join(materialize_lookup(by_document), DOCUMENT)
        .select(DOCUMENT, "at", _tokenize_words().alias("words"))
        .select(DOCUMENT, "words", F.inline("at"))
        .select(DOCUMENT, "item", "start", _join_and_pad(passage).alias("passage"))
    )
    matched_shingles = F.filter(
        "shingles", lambda shingle: F.col("passage").contains(shingle.shingle)
    )
    best_match = F.max(
        F.struct("similarity", (-F.greatest("start", F.lit(0))).alias("earliness"))
    )
    return materialize(
        join_null_safe(
            passages, materialize_lookup(item_shingles.drop("stakes")), ["item"]
        )
        .withColumn(
            "similarity",
            _sum_weights(matched_shingles) / _sum_weights(F.col("shingles")),
        )
        .groupBy(DOCUMENT, "item_id")
        .agg(
            best_match.similarity.alias("similarity"),
            (-best_match.earliness).alias("start"),
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def report_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, item count and best match for each row of ``documents``."""
    best_match = F.max(F.struct("similarity", "item_id"))
    by_document = matches.groupBy(DOCUMENT).agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return join_lookup(
        documents.select(document_key()), materialize(by_document), [DOCUMENT]
    ).select(
        f"{DOCUMENT}.doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.nvl("n_items", F.lit(0)).alias("n_items"),
        F.nvl("best.similarity", F.lit(0.0)).alias("similarity"),
        "best.item_id",
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents matched by :func:`find_contamination`, preserving all columns."""
    return anti_join_documents(
        documents, find_contamination(documents, benchmark, **options)
    )


def with_blocks(windows: DataFrame, radius: int) -> DataFrame:
    """Explode fingerprints into ``block`` join keys that encode bits, offset and window size."""
    boundaries = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = (
        F.shiftright("fingerprint", low).bitwiseAND((1 << high - low) - 1)
        + F.shiftleft(F.col("size").cast("long") * 64 + low, 32)
        for low, high in pairwise(boundaries)
    )
    return windows.select("*", F.explode(F.array(*blocks)).alias("block"))


def _tokenize_words() -> Column:
    text = F.lower(F.nvl("text", F.lit("")))
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _join_and_pad(words: Column) -> Column:
    return F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" "))


def _sum_weights(shingles: Column) -> Column:
    return F.aggregate(
        shingles, F.lit(0).cast("long"), lambda acc, shingle: acc + shingle.weight
    )


def _guaranteed_run_length(min_similarity: float, shingle_words: int) -> Column:
    """Return the longest run of intact words guaranteed in any match, using the actual weights.

    An edit costs the ``stakes`` of at least ``shingle_words - 1`` adjacent shingles, or fewer at
    an item boundary. A run length is guaranteed if breaking every such run drops the similarity
    below the threshold. It is found by binary search, up to what the largest window can use.
    """
    edit_span = max(shingle_words - 1, 1)
    zero = F.lit(0).cast("long")

    def compute_min_loss(max_run: Column) -> Column:
        """Return the minimum weight lost if at most ``max_run`` consecutive shingles stay intact."""

        # Dynamic programming state: for each recent shingle, the minimum loss if an edit ends there.
        def advance(losses: Column, pos: Column) -> Column:
            edit_costs = [
                F.coalesce(F.get("stakes", pos - lag), zero) for lag in range(edit_span)
            ]
            new_edit_loss = sum(
                edit_costs, F.array_min(F.slice(losses, 1, max_run + 1))
            )
            min_loss = F.least(new_edit_loss, F.element_at(losses, -1) + edit_costs[0])
            return F.concat(F.slice(losses, 2, max_run + edit_span), F.array(min_loss))

        positions = F.sequence(F.lit(0), F.size("stakes") + edit_span - 1)
        return F.element_at(
            F.aggregate(positions, F.array_repeat(zero, max_run + edit_span), advance),
            -1,
        )

    def try_extend_run(run_length: Column, step: Column) -> Column:
        total_weight = _sum_weights(F.col("shingles"))
        max_similarity = (
            total_weight - compute_min_loss(run_length + step - shingle_words)
        ) / total_weight
        return F.when(max_similarity < min_similarity, run_length + step).otherwise(
            run_length
        )

    steps = [
        1 << bit
        for bit in reversed(range((_WINDOW_SIZES[-1] + _MAX_STRIDE).bit_length()))
    ]
    return F.aggregate(F.lit(steps), F.lit(shingle_words), try_extend_run)


def _find_candidate_positions(
    documents: DataFrame, items: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Find candidate ``start`` positions per document and ``item`` by matching fingerprints.

    Documents are windowed at a stride and items at every word, so one pair always aligns. A single
    edit changes all item-sized windows, so items also get windows that fit between edits.
    """
    min_intact_words = items.agg(F.min("intact_words")).first()[0] or shingle_words
    stride = min(_MAX_STRIDE, min_intact_words - shingle_words + 1)

    def fit_window_size(length_col: str) -> Column:
        return F.array_max(
            F.filter(
                F.lit(_WINDOW_SIZES),
                lambda size: size + stride - 1 <= F.col(length_col),
            )
        )

    item_window_sizes = F.array(
        fit_window_size("item_words"), fit_window_size("intact_words")
    )
    sized_items = items.select(
        "item", "item_words", "words", item_window_sizes.alias("sizes")
    )
    sizes = sorted(
        row[0] for row in sized_items.select(F.explode("sizes")).distinct().collect()
    ) or [1]
    item_windows = window_fingerprints(sized_items, sizes, 1).filter(
        F.array_contains("sizes", F.col("size"))
    )
    index = materialize(
        with_blocks(item_windows, radius)
        .drop("sizes", "size")
        .withColumnsRenamed({"start": "offset", "fingerprint": "wanted"})
    )

    tokenized = documents.select(document_key(), _tokenize_words().alias("words"))
    probes = with_blocks(window_fingerprints(tokenized, sizes, stride), radius)
    is_within_radius = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= radius
    )
    partition_bytes = max(
        get_broadcast_limit(documents.sparkSession), _MIN_PARTITION_BYTES
    )
    n_partitions = max(math.ceil(estimate_broadcast_bytes(index) / partition_bytes), 1)
    partition_id = F.pmod(F.xxhash64("item", "offset", "block"), n_partitions)
    candidates = (
        probes.join(F.broadcast(index.filter(partition_id == i)), "block")
        .filter(is_within_radius)
        .select(
            DOCUMENT,
            "item",
            "item_words",
            (F.col("start") - F.col("offset")).alias("start"),
        )
        for i in range(n_partitions)
    )
    # Materialize the joins sequentially so that only one broadcast is in use at a time.
    return reduce(DataFrame.union, map(materialize, candidates))


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct ``shingles`` and the minimum edit cost per position (``stakes``).

    A shingle repeated within an item may still match at another position, so its edit cost is zero.
    Weights are integers so that their sums don't depend on summation order.
    """
    shingles = F.transform(
        F.sequence(F.lit(1), F.col("item_words") - shingle_words + 1),
        lambda start: _join_and_pad(F.slice("words", start, shingle_words)),
    )
    occurrences = (
        items.select(
            "item", "item_id", F.posexplode(shingles).alias("place", "shingle")
        )
        .groupBy("item", "item_id", "shingle")
        .agg(F.collect_list("place").alias("places"))
    )
    idf = F.ceil(1000 * F.log1p(items.count() / F.count("*")))
    edit_cost = (
        F.when(F.size("places") == 1, F.col("weight")).otherwise(0).alias("stake")
    )
    edit_costs = F.transform(
        "places", lambda pos: F.struct(pos.alias("place"), edit_cost)
    )
    return (
        join_null_safe(
            occurrences,
            occurrences.groupBy("shingle").agg(idf.alias("weight")),
            ["shingle"],
        )
        .groupBy("item", "item_id")
        .agg(
            F.collect_list(F.struct("shingle", "weight")).alias("shingles"),
            F.sort_array(F.flatten(F.collect_list(edit_costs))).stake.alias("stakes"),
        )
    )
