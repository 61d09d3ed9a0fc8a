"""A multiple-instance quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages. The :mod:`attention` network is trained on a bounded sample of
the labelled documents. It has a few thousand parameters and is shipped to the executors, which
score every passage of every text without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.llm import attention
from coverlake.llm.attention import Network
from coverlake.llm.passages import split_passages, extract_features
from coverlake.llm.tables import sanitized_text
from coverlake.sources.scratch import materialize

MIN_QUALITY_SCORE = 0.3

_PASSAGES_PER_BATCH = 1024


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> Network:
    """Train a binary classifier on the ``quality`` column of ``labels``, joined on ``doc_id``.

    Samples whole labelled documents in an order determined by ``seed``, up to ``max_documents``
    and ``max_bytes`` of total text. Labels other than 0 and 1, null IDs and duplicates are
    ignored. With no labelled documents, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(documents, "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "quality"))
        .orderBy("lot")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", sanitized_text().alias("text"))
    candidates = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes)
        .select(F.xxhash64("lot", "text").alias("lot"), "text", "quality")
        .distinct()
    )
    within_budget = (
        candidates.select("lot", F.octet_length("text").alias("size"))
        .orderBy("lot")
        .limit(max_documents)
        .withColumn("so_far", F.sum("size").over(Window.orderBy("lot")))
        .filter(F.col("so_far") <= max_bytes)
    )
    sample = candidates.join(F.broadcast(within_budget), "lot", "left_semi").toArrow()
    sample = sample.sort_by("lot")
    passages, bag_sizes = split_passages(sample["text"].combine_chunks())
    features = np.vstack(list(_iter_feature_batches(passages)))
    return attention.fit(features, bag_sizes, sample["quality"].to_numpy(), seed)


def quality_score(model: Network) -> Column:
    """Return the probability that a row's full ``text`` has quality 1. Null is scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        passages, bag_sizes = split_passages(texts)
        return pa.array(model.score(_iter_feature_batches(passages), bag_sizes))

    return score(sanitized_text())


def drop_low_quality(
    documents: DataFrame, model: Network, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with all columns. Rows are scored independently."""
    return documents.filter(quality_score(model) >= min_score)


def _iter_feature_batches(passages: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, max(len(passages), 1), _PASSAGES_PER_BATCH):
        yield extract_features(passages[start : start + _PASSAGES_PER_BATCH])
