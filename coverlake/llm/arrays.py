"""Helpers for the array work inside tasks."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# 2**64 divided by the golden ratio. The top bits of a product with it are a good hash.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of runs with these lengths, its run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True for the first of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes, but for the last of each, stay within a limit."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(sizes)]))


def rebatch_by_text_size(batches: Batches, limit: int) -> Batches:
    """The same rows in batches of about ``limit`` bytes of ``text``, to bound a task's memory."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets that part them."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    unsliced = pa.concat_arrays([texts])
    return np.frombuffer(unsliced.buffers()[2], np.uint8, offsets[-1]), offsets


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The string or binary array whose values lie between the offsets. Nothing is copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each place, the eight bytes from there on as a little-endian number; zeros follow."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sum_by_key(batches: Batches, rows_at_once: int = 1 << 20) -> Batches:
    """Merge batches of a key and a count as far as a bound allows, so that fewer rows leave."""
    held = []
    for batch in chain(batches, [None]):
        if held and (batch is None or sum(map(len, held)) > rows_at_once):
            key, count = names = held[0].schema.names
            groups = pa.Table.from_batches(held).group_by(key, use_threads=False)
            yield from groups.aggregate([(count, "sum")]).rename_columns(
                names
            ).to_batches()
            held = []
        held.append(batch)
    # The worker is reused, and Arrow would keep the hash tables' memory from the next task.
    pa.default_memory_pool().release_unused()
