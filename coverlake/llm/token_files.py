"""Write a corpus as binary files of token ids, and read them back.

The output folder contains shards in the :mod:`shard_format` layout and a Parquet ``manifest`` table
that lists them in order with their starting token offsets. Each task attempt writes a uniquely
named file, and Spark commits the manifest last. A lost executor can therefore leave an orphaned
file, but it is never visible to readers.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverlake.llm.arrays import (
    Batches,
    rebatch_by_text_size,
    from_byte_buffers,
    lengths_to_offsets,
    slice_by_size,
)
from coverlake.llm.shard_format import Shard, write_shard
from coverlake.llm.tables import text_digest, sanitized_text
from coverlake.llm.tokenizer import TEXT_BYTES_PER_BATCH, Encoder, TokenizerFile
from coverlake.sources import files
from coverlake.sources.scratch import materialize

MANIFEST = "manifest"
SHARD_TEXT_BYTES = 80 << 20

_IDS_PER_BATCH = 1 << 18


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    order: Sequence[Column | str] = ("doc_id",),
    shards: int | None = None,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the documents in ascending ``order``.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates. Nulls
    sort first and ties are broken by text hash. ``doc_id`` is the only other column kept. Empty
    input produces an empty manifest. Raises ``FileExistsError`` if a manifest already exists.

    The shuffle happens before tokenization because token ids are larger than the text. If
    ``shards`` is not given, :func:`choose_shard_count` scans the texts once beforehand. Executors
    write through Arrow file systems, such as a shared mount, HDFS or S3.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds token files already")
    files.make_folder(spark, folder)

    rows = documents.select(
        F.struct(*order, text_digest()).alias("place"),
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
    )
    write_partition = partial(
        _write_partition, folder, TokenizerFile.read(tokenizer_path), end_id
    )
    shard_metadata = materialize(
        rows.repartitionByRange(shards or choose_shard_count(documents), "place")
        .sortWithinPartitions("place")
        .drop("place")
        .mapInArrow(write_partition, "shard bigint, file string, n_tokens bigint")
    )
    # This unpartitioned window only processes one small row per shard: about a million for 100 TB.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_metadata.withColumn("start", start).write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` is binary, with each id stored as a little-endian unsigned 32-bit integer.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    partitioned_by_shard = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    return partitioned_by_shard.mapInArrow(
        partial(_read, folder),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def choose_shard_count(documents: DataFrame) -> int:
    """Choose a shard count targeting ``SHARD_TEXT_BYTES`` each, increased to avoid idle cores."""
    text_bytes = (
        documents.agg(F.sum(F.octet_length("text")) + F.count("*")).first()[0] or 1
    )
    cores = documents.sparkSession.sparkContext.defaultParallelism
    min_shards = min(cores, text_bytes // TEXT_BYTES_PER_BATCH)
    return max(math.ceil(text_bytes / SHARD_TEXT_BYTES), min_shards)


def _resolve_path(folder: str, file_name: str) -> tuple[FileSystem, str]:
    uri = quote(f"{folder}/{file_name}", safe="/:@")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition(
    folder: str, tokenizer: TokenizerFile, end_id: int, batches: Batches
) -> Batches:
    encoded_batches = _encode_batches(tokenizer, end_id, batches)
    shard_id = TaskContext.get().partitionId()
    if (first_batch := next(encoded_batches, None)) is None:
        return
    file_name = f"shard-{shard_id:07d}-{uuid.uuid4().hex}.s8b"
    file_system, path = _resolve_path(folder, file_name)
    with file_system.open_output_stream(path) as sink:
        n_tokens = write_shard(sink, chain([first_batch], encoded_batches))
    yield pa.record_batch(
        {"shard": [shard_id], "file": [file_name], "n_tokens": [n_tokens]}
    )


def _encode_batches(
    tokenizer: TokenizerFile, end_id: int, batches: Batches
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield (document ids, token ids) per batch. Neither array keeps the input batch in memory."""
    encoder = None
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH):
        encoder = encoder or Encoder(tokenizer)
        tokens = encoder.encode(batch["text"])
        # Arrow's pool retains freed memory. Release it so NumPy and the next batch can use it.
        pa.default_memory_pool().release_unused()
        yield pa.concat_arrays([batch["doc_id"]]), _append_end_id(tokens, end_id)


def _append_end_id(tokens: pa.ListArray, end_id: int) -> pa.ListArray:
    lengths = tokens.value_lengths().to_numpy()
    ids = np.insert(tokens.flatten().to_numpy(), np.cumsum(lengths), end_id)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths + 1).astype(np.int32), ids
    )


def _read(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _resolve_path(folder, entry["file"])
        with file_system.open_input_file(path) as source:
            shard = Shard(source)
            for doc_slice in slice_by_size(np.diff(shard.doc_offsets), _IDS_PER_BATCH):
                offsets = shard.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = shard.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": from_byte_buffers(
                            ids, (offsets - offsets[0]) * ids.itemsize, pa.binary()
                        ),
                    }
                )
