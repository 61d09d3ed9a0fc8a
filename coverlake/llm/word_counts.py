"""Exact word counts for a corpus, and the smoothed unigram model built from them.

The vocabulary grows with the corpus, so it is never broadcast in full. Only the most frequent words
are, up to a fixed size, which lets most tokens be scored map-side. The remaining tokens are
shuffled and joined to the full table, so hot keys stay out of that join.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.arrays import (
    Batches,
    rebatch_by_text_size,
    lengths_to_offsets,
    sum_by_key,
)
from coverlake.operators.joins import join_null_safe
from coverlake.sources.scratch import materialize

END_TOKEN = "E"
"""The end-of-text token. Words are lowercased, so none can collide with it."""

TEXT_BYTES_PER_BATCH = 2 << 20
SMOOTHING = 0.1

_ENTRY_BYTES = 48


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace and append the end token."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of ``word`` and ``count``, with totals and the most frequent words."""

    table: DataFrame
    tokens: int
    distinct: int
    frequent: pa.Table

    @classmethod
    def of(cls, texts: DataFrame, max_frequent_bytes: int) -> "WordCounts":
        """Count all tokens, limiting the ``frequent`` table to ``max_frequent_bytes`` per task."""
        partial_counts = texts.mapInArrow(
            _count_word_batches, "word string, count bigint"
        )
        table = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        buckets = (
            table.groupBy(F.floor(F.log2("count")))
            .agg(
                F.min("count").alias("least"),
                F.sum("count").alias("tokens"),
                F.count("*").alias("words"),
                F.sum(F.octet_length("word") + _ENTRY_BYTES).alias("size"),
            )
            .collect()
        )
        buckets.sort(key=lambda row: -row.least)
        cumulative_sizes = accumulate(row.size for row in buckets)
        thresholds = [
            row.least
            for row, size in zip(buckets, cumulative_sizes)
            if size <= max_frequent_bytes
        ]
        frequent = table.filter(
            F.col("count") >= min(thresholds, default=None)
        ).toArrow()
        n_tokens = sum(row.tokens for row in buckets)
        vocab_size = sum(row.words for row in buckets)
        return cls(table, n_tokens, vocab_size, frequent.combine_chunks())

    def settle_rare(self, scored: DataFrame) -> DataFrame:
        """Score the rare words from :func:`score_frequent_tokens` into ``n_known`` and ``base_score``."""
        indexed = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_words = indexed.select("row", F.explode("rare_words").alias("word"))
        gains = join_null_safe(rare_words, self.table, ["word"]).select(
            "row",
            F.lit(1).cast("long").alias("n_known"),
            F.log10(1 + F.col("count") / SMOOTHING).alias("gain"),
        )
        passthrough_cols = [
            name
            for name in scored.columns
            if name not in (*gains.columns, "rare_words")
        ]
        oov_log_prob = float(
            np.log10(SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1)))
        )
        return (
            indexed.unionByName(gains, allowMissingColumns=True)
            .groupBy("row")
            .agg(
                *(F.max(name).alias(name) for name in passthrough_cols),
                F.sum("n_known").alias("n_known"),
                (F.sum("gain") + F.max("n_tokens") * oov_log_prob).alias("base_score"),
            )
            .drop("row")
        )


FREQUENT_COLUMNS = (
    "n_tokens bigint, n_known bigint, gain double, rare_words array<string>"
)


def score_frequent_tokens(
    tokens: pa.ListArray, frequent: pa.Table
) -> dict[str, pa.Array]:
    """Sum the log10 gain of each text's frequent tokens over unseen ones, and list its rare words."""
    words = tokens.flatten()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    counts = (
        frequent["count"]
        .take(pc.index_in(words, frequent["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = counts == 0
    rare_offsets = lengths_to_offsets(is_rare)[offsets]
    return {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - rare_offsets),
        "gain": np.add.reduceat(np.log10(1 + counts / SMOOTHING), offsets[:-1]),
        "rare_words": pa.ListArray.from_arrays(
            rare_offsets.astype("i4"), words.filter(is_rare)
        ),
    }


def _count_word_batches(batches: Batches) -> Batches:
    rebatched = rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH)
    batch_counts = (
        tokenize(batch["text"]).flatten().value_counts().flatten()
        for batch in rebatched
    )
    return sum_by_key(
        pa.record_batch(columns, ["word", "count"]) for columns in batch_counts
    )
