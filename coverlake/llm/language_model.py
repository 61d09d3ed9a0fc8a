"""Score texts by their code length in bits under a context-mixing model of the corpus.

Training consists of three aggregations, each covering all training texts:

1. Count each distinct n-gram. Later steps use these counts instead of the text.
2. Sum the n-gram counts into the bit predictors' cells, with one row per context.
3. Train the mixer online on each task's shard of the n-grams, then average the weights. Predictions
   use leave-one-out counts; otherwise the mixer would overweight long contexts.

The context table grows with the corpus, so only its most frequent rows are broadcast. N-grams and
texts are processed in batches (the ``portion`` column), and each batch fetches the remaining cells
it needs by joining to the table.

During scoring, the refiner resets to its trained state for each text and adapts only to the prefix
already read, so each score is a valid probability and is independent of the other scored texts.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.arrays import (
    Batches,
    rebatch_by_text_size,
    from_byte_buffers,
    to_byte_buffers,
    is_run_start,
    sum_by_key,
)
from coverlake.llm.context_mixing import (
    MAX_ORDER,
    NIBBLE_BITS,
    ROW_CELLS,
    OddsTable,
    Weights,
    compute_cell_keys,
    compute_code_lengths,
    extract_distinct_grams,
    extract_grams,
    fit_online,
    log_odds,
    iter_text_chunks,
)
from coverlake.llm.tables import sanitized_text
from coverlake.llm.word_counts import (
    END_TOKEN,
    FREQUENT_COLUMNS,
    TEXT_BYTES_PER_BATCH,
    WordCounts,
    score_frequent_tokens,
    tokenize,
)
from coverlake.operators.joins import join_null_safe
from coverlake.sources.scratch import materialize

_CELL_BYTES = 4
_GRAMS_PER_STRIPE = 1 << 15
_GRAMS_PER_STEP = 1024
_GRAMS_PER_TASK = 1 << 19
_MAX_BUFFERED_GRAMS = 1 << 22
# N-gram lookups and mixing are shared across the texts in a batch.
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The bit predictors, the mixer's initial weights, and a baseline unigram model.

    The broadcast ``table`` holds the frequent contexts; the materialized ``rare`` holds the rest.
    """

    table: Broadcast
    rare: DataFrame
    weights: Weights
    words: WordCounts


def fit_language_model(
    documents: DataFrame,
    frequent_contexts: int = 1 << 19,
    frequent_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train on each row's full ``text``, treating null as empty and counting duplicate rows.

    ``frequent_contexts`` limits the number of broadcast predictor rows (about 90 bytes each), and
    ``frequent_bytes`` limits the size of the broadcast vocabulary. Neither affects the results.
    With no training texts, every bit starts at probability 0.5.
    """
    texts = documents.select(sanitized_text().alias("text"))
    # Counts are already summed per task, so another map-side aggregation would save little.
    partial_counts = texts.mapInArrow(
        _count_grams, "gram bigint, count bigint"
    ).repartition("gram")
    grams = materialize(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    num_grams = grams.count()

    stripe = F.pmod(F.xxhash64(_context_of_cell()), num_grams // _GRAMS_PER_STRIPE + 1)
    contexts = materialize(
        grams.mapInArrow(_count_cells, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .groupBy(stripe)
        .applyInArrow(
            _compute_odds_rows,
            "context long, count long, of_all binary, of_others binary",
        )
    )
    is_frequent = _is_frequent(contexts, frequent_contexts)
    leave_one_out_table, leave_one_out_rare = _split_by_frequency(
        contexts, "of_others", is_frequent
    )
    weights = _fit_weights(grams, num_grams, leave_one_out_table, leave_one_out_rare)
    leave_one_out_table.destroy()
    table, rare_contexts = _split_by_frequency(contexts, "of_all", is_frequent)
    return LanguageModel(
        table, rare_contexts, weights, WordCounts.of(texts, frequent_bytes)
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores per input row, keeping its ``doc_id`` even if null or duplicated.

    ``score`` is the log10 probability of the text's tokens joined by single spaces, and
    ``bits_per_byte`` is their code length per byte. ``base_score`` is the log10 probability under
    the unigram model, whose vocabulary covers ``n_known`` of the ``n_tokens``. Null or empty text
    is scored as just the end token. Other columns are ignored.
    """
    table, weights = model.table, model.weights
    frequent_words = documents.sparkSession.sparkContext.broadcast(model.words.frequent)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    batched_texts = materialize(
        texts.mapInArrow(
            partial(_build_scoring_batches, table, frequent_words),
            f"portion bigint, cells binary, spelled string, doc_id bigint, {FREQUENT_COLUMNS}",
        )
    )
    packed_cells = batched_texts.select("portion", "cells").dropna()
    odds = _lookup_rare_odds(
        packed_cells.mapInArrow(_unpack_cells, "portion bigint, cell bigint"),
        model.rare,
    )
    scored = (
        batched_texts.drop("cells")
        .groupBy("portion")
        .cogroup(odds.groupBy("portion"))
        .applyInArrow(
            lambda rows, cells: _score(rows, _with_rare_odds(table, cells), weights),
            f"doc_id bigint, score double, bits_per_byte double, {FREQUENT_COLUMNS}",
        )
    )
    return model.words.settle_rare(scored)


def serialize_tokens(tokens: pa.ListArray) -> pa.Array:
    """Build the model input: end-token padding followed by the space-separated tokens."""
    return pc.binary_join_element_wise(
        END_TOKEN * (MAX_ORDER - 1), pc.binary_join(tokens, " "), " "
    )


def _count_grams(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams = extract_grams(serialize_tokens(tokenize(batch["text"]))).view(np.int64)
        grams.sort()
        run_starts = np.flatnonzero(is_run_start(grams))
        return pa.record_batch(
            {"gram": grams[run_starts], "count": np.diff(run_starts, append=len(grams))}
        )

    return sum_by_key(
        map(count_batch, rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH)),
        _MAX_BUFFERED_GRAMS,
    )


def _count_cells(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = compute_cell_keys(batch["gram"].to_numpy().view(np.uint64))
        counts = np.broadcast_to(batch["count"].to_numpy()[:, None], cells.shape)
        return pa.record_batch({"cell": cells.ravel(), "count": counts.ravel()})

    return sum_by_key(map(count_batch, batches))


def _context_of_cell() -> Column:
    return F.shiftright("cell", NIBBLE_BITS)


def _compute_odds_rows(stripe: pa.Table) -> pa.Table:
    cells = stripe["cell"].to_numpy()
    contexts, row_indices = np.unique_inverse(cells >> NIBBLE_BITS)
    counts = np.zeros((len(contexts), ROW_CELLS), np.int64)
    counts[row_indices, cells % ROW_CELLS] = stripe["count"].to_numpy()
    offsets = np.arange(len(contexts) + 1) * ROW_CELLS * _CELL_BYTES
    odds = {
        name: from_byte_buffers(log_odds(counts, leave_out), offsets, pa.binary())
        for leave_out, name in enumerate(["of_all", "of_others"])
    }
    return pa.table({"context": contexts, "count": counts.sum(axis=1), **odds})


def _is_frequent(contexts: DataFrame, max_contexts: int) -> Column:
    """Return a minimum-count predicate that matches at most ``max_contexts`` contexts."""
    bins = (
        contexts.groupBy(F.floor(8 * F.log2("count")))
        .agg(F.min("count").alias("least"), F.count("*").alias("size"))
        .collect()
    )
    bins.sort(key=lambda row: -row.least)
    cumulative_sizes = accumulate(row.size for row in bins)
    thresholds = [
        row.least for row, size in zip(bins, cumulative_sizes) if size <= max_contexts
    ]
    return F.col("count") >= min(thresholds) if thresholds else F.lit(False)


def _split_by_frequency(
    contexts: DataFrame, odds_column: str, is_frequent: Column
) -> tuple[Broadcast, DataFrame]:
    columns = "context", F.col(odds_column).alias("odds")
    frequent_rows = contexts.filter(is_frequent).select(*columns).toArrow()
    table = OddsTable.of(
        frequent_rows["context"].to_numpy(), _unpack_odds(frequent_rows)
    )
    rare_contexts = contexts.filter(~is_frequent).select(*columns)
    return contexts.sparkSession.sparkContext.broadcast(table), rare_contexts


def _unpack_odds(rows: pa.Table) -> np.ndarray:
    return to_byte_buffers(rows["odds"].combine_chunks())[0].view(np.uint32)


def _lookup_rare_odds(
    requested_cells: DataFrame, rare_contexts: DataFrame
) -> DataFrame:
    """Look up the ``odds`` for each ``portion`` and ``cell``, dropping cells of unseen contexts."""
    keyed_cells = requested_cells.withColumn("context", _context_of_cell())
    matched_cells = join_null_safe(
        keyed_cells, rare_contexts.hint("merge"), ["context"]
    )
    start_byte = (F.col("cell") % ROW_CELLS * _CELL_BYTES + 1).cast("int")
    return matched_cells.select(
        "portion", "cell", F.substring("odds", start_byte, _CELL_BYTES).alias("odds")
    )


def _with_rare_odds(table: Broadcast, cells: pa.Table) -> OddsTable:
    if not len(cells):
        return table.value
    return table.value.with_rare(cells["cell"].to_numpy(), _unpack_odds(cells))


def _fit_weights(
    grams: DataFrame, num_grams: int, table: Broadcast, rare_contexts: DataFrame
) -> Weights:
    """Train a mixer on each shard of the n-grams and average the weights.

    N-grams are partitioned and sorted by hash, so every shard is a representative sample.
    """
    if not num_grams:
        return Weights.untrained()

    def find_rare_cells(rows: pa.Table) -> pa.Table:
        cells = table.value.rare_cells(rows["gram"].to_numpy().view(np.uint64))
        return pa.table(
            {"portion": pa.repeat(rows["portion"][0], len(cells)), "cell": cells}
        )

    def train_shard(rows: pa.Table, cells: pa.Table) -> pa.Table:
        return _train_mixer(
            rows.sort_by("lot").combine_chunks(), _with_rare_odds(table, cells)
        )

    gram_hash = F.xxhash64("gram")
    num_shards = math.ceil(num_grams / _GRAMS_PER_TASK)
    shards = grams.withColumns(
        {"lot": gram_hash, "portion": F.pmod(gram_hash, num_shards)}
    ).groupBy("portion")
    odds = _lookup_rare_odds(
        shards.applyInArrow(find_rare_cells, "portion bigint, cell bigint"),
        rare_contexts,
    )
    mean_weights = (
        shards.cogroup(materialize(odds).groupBy("portion"))
        .applyInArrow(train_shard, "place bigint, value double")
        .groupBy("place")
        .agg(F.avg("value").alias("value"))
    )
    return Weights.from_flat(
        mean_weights.toArrow().sort_by("place")["value"].to_numpy()
    )


def _train_mixer(grams: pa.Table, table: OddsTable) -> pa.Table:
    minibatches = (
        (batch["gram"].to_numpy().view(np.uint64), batch["count"].to_numpy())
        for batch in grams.to_batches(_GRAMS_PER_STEP)
    )
    flat_weights = fit_online(table, minibatches).flat().astype(float)
    return pa.table({"place": np.arange(len(flat_weights)), "value": flat_weights})


def _build_scoring_batches(
    table: Broadcast, frequent: Broadcast, batches: Batches
) -> Batches:
    """Tokenize and batch texts, packing all of a batch's rare ``cells`` into its first row."""
    first_batch_id = TaskContext.get().partitionId() << 32
    for batch_id, batch in enumerate(
        rebatch_by_text_size(batches, _BATCH_BYTES), first_batch_id
    ):
        tokens = tokenize(batch["text"])
        serialized = serialize_tokens(tokens)
        cells = [
            table.value.rare_cells(extract_distinct_grams(chunk))
            for _, chunk in iter_text_chunks(serialized)
        ]
        packed_cells = np.sort(pa.chunked_array(cells).unique().to_numpy()).tobytes()
        yield pa.record_batch(
            {
                "portion": np.full(len(batch), batch_id),
                "cells": pa.array(
                    [packed_cells, *[None] * (len(batch) - 1)], pa.binary()
                ),
                "spelled": serialized,
                "doc_id": batch["doc_id"],
                **score_frequent_tokens(tokens, frequent.value),
            }
        )


def _unpack_cells(batches: Batches) -> Batches:
    for batch in batches:
        for batch_id, packed_cells in zip(batch["portion"], batch["cells"]):
            cells = np.frombuffer(packed_cells.as_py(), np.int64)
            yield pa.record_batch(
                {"portion": pa.repeat(batch_id, len(cells)), "cell": cells}
            )


def _score(texts: pa.Table, table: OddsTable, weights: Weights) -> pa.Table:
    serialized = texts["spelled"].combine_chunks()
    bits = compute_code_lengths(serialized, table, weights)
    lengths = pc.binary_length(serialized).to_numpy() - MAX_ORDER
    return (
        texts.drop_columns(["portion", "spelled"])
        .append_column("score", pa.array(-bits * math.log10(2)))
        .append_column("bits_per_byte", pa.array(bits / lengths))
    )
