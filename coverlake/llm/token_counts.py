"""Exact token counts for documents of any size, using overlap resynchronization.

Long texts are split into chunks and distributed across the cluster. Each chunk is extended to
overlap the next and encoded with offsets, and the start of the next chunk is encoded separately.
The two encodings are aligned at a word boundary they share, far enough from both split points to be
unaffected by them. Such a boundary is stable: tokens never span words and pre-tokenization has no
lookbehind, so the two encodings agree from there on.

A chunk's partial count (the ``credit`` column) is its token count before the boundary minus the
next chunk's token count before it. This equals the difference between encoding the rest of the text
from this chunk and from the next, so the partial counts sum to the count for the whole text. If
there is no shared boundary, the chunk is retried with a larger overlap, in the worst case extending
to the end of the text.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.llm.arrays import Batches, rebatch_by_text_size
from coverlake.llm.tables import sanitized_text
from coverlake.llm.tokenizer import TEXT_BYTES_PER_BATCH, Encoder, TokenizerFile
from coverlake.operators.joins import join_null_safe, join_salted, materialize_lookup
from coverlake.sources.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 16
_SPAN_SCHEMA = "digest string, start bigint, stop bigint"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Each special token in a text counts as one token, and no tokens are added. Null and empty texts
    have a count of 0. Ids may be null or duplicated. Duplicate long texts are encoded only once.
    Other columns are ignored.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    tokenizer = TokenizerFile.read(tokenizer_path)
    n_bytes = F.octet_length("text").cast("long")
    texts = documents.select("doc_id", sanitized_text().alias("text")).withColumns(
        {
            "n_bytes": n_bytes,
            "digest": F.when(n_bytes > chunk_chars, F.sha2("text", 256)),
        }
    )
    schema = texts.drop("text").withColumn("n_tokens", F.lit(None).cast("long")).schema
    doc_counts = materialize(
        texts.mapInArrow(partial(_count_single_chunks, tokenizer), schema)
    )

    long_texts = texts.filter(F.col("n_bytes") > chunk_chars).select("digest", "text")
    counts_by_digest = _count_in_chunks(
        long_texts, tokenizer, chunk_chars, overlap_chars
    )
    is_single_chunk = F.col("digest").isNull()
    long_docs = doc_counts.filter(~is_single_chunk).drop("n_tokens")
    long_doc_counts = join_salted(
        long_docs, materialize(counts_by_digest), "digest", spread_by="doc_id"
    )
    return (
        doc_counts.filter(is_single_chunk).unionByName(long_doc_counts).drop("digest")
    )


def _count_single_chunks(tokenizer: TokenizerFile, batches: Batches) -> Batches:
    """Count tokens in single-chunk texts during the scan, since they need no alignment."""
    encoder = Encoder(tokenizer)
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH):
        is_single_chunk = batch["digest"].is_null()
        short_docs = batch.filter(is_single_chunk)
        long_docs = batch.filter(batch["digest"].is_valid())
        counts = encoder.encode(short_docs["text"]).value_lengths().cast(pa.int64())
        for rows, n_tokens in (short_docs, counts), (
            long_docs,
            pa.nulls(len(long_docs), pa.int64()),
        ):
            yield rows.drop_columns("text").append_column("n_tokens", n_tokens)


def _count_in_chunks(
    texts: DataFrame, tokenizer: TokenizerFile, chunk_chars: int, overlap: int
) -> DataFrame:
    spans = F.transform(
        F.sequence(F.lit(0), F.length("text").cast("long") - 1, F.lit(chunk_chars)),
        lambda start: F.struct(
            start.alias("start"), (start + chunk_chars).alias("stop")
        ),
    )
    pending = texts.withColumn("spans", spans)
    attempts = []
    while True:
        chunks = pending.mapInArrow(
            partial(_split_into_chunks, overlap), f"{_SPAN_SCHEMA}, text string"
        ).distinct()
        partial_counts = chunks.mapInArrow(
            partial(_count_chunk_batches, tokenizer, overlap),
            f"{_SPAN_SCHEMA}, credit bigint",
        )
        attempts.append(materialize(partial_counts))
        unaligned_chunks = attempts[-1].filter(F.col("credit").isNull())
        if unaligned_chunks.isEmpty():
            by_digest = reduce(DataFrame.union, attempts).groupBy("digest")
            return by_digest.agg(F.sum("credit").alias("n_tokens"))
        pending = join_null_safe(
            texts,
            materialize_lookup(_merge_adjacent_spans(unaligned_chunks)),
            ["digest"],
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def _merge_adjacent_spans(unaligned_chunks: DataFrame) -> DataFrame:
    """Merge adjacent unaligned chunks so a retry doesn't encode the same text repeatedly."""
    window = Window.partitionBy("digest").orderBy("start")
    is_run_start = ~F.lag("stop").over(window).eqNullSafe(F.col("start"))
    return (
        unaligned_chunks.withColumn("run", F.count_if(is_run_start).over(window))
        .groupBy("digest", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("digest")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )


def _split_into_chunks(overlap: int, batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH):
        for row in batch.to_pylist():
            for span in row["spans"]:
                chunk = row["text"][span["start"] : span["stop"] + overlap]
                yield pa.RecordBatch.from_pylist(
                    [{"digest": row["digest"], **span, "text": chunk}]
                )


def _count_chunk_batches(
    tokenizer: TokenizerFile, overlap: int, batches: Batches
) -> Batches:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH):
        encoder = Encoder(tokenizer)
        partial_counts = [
            _count_chunk_tokens(
                encoder,
                row["text"],
                row["stop"] - row["start"],
                overlap,
                tokenizer.reach,
            )
            for row in batch.to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "credit", pa.array(partial_counts, pa.int64())
        )


def _count_chunk_tokens(
    encoder: Encoder, chunk: str, next_start: int, overlap: int, margin: int
) -> int | None:
    """Return a chunk's partial count, or None if it can't be aligned with the next chunk."""
    boundaries = encoder.boundaries(chunk)
    next_boundaries = encoder.boundaries(chunk[next_start:])
    reaches_text_end = len(chunk) < next_start + overlap
    if reaches_text_end:
        return boundaries[len(chunk)] - next_boundaries[len(chunk[next_start:])]
    for offset, tokens_before in next_boundaries.items():
        if margin <= offset <= overlap - margin and next_start + offset in boundaries:
            return boundaries[next_start + offset] - tokens_before
    return None
