"""Online logistic mixing of bit predictors, after Mahoney, "Adaptive weighing of context models".

Each bit is predicted once per context order from the counts for its context: the preceding bytes
and the earlier bits of the current byte. A mixer computes a weighted sum of these log odds, with
the weight set gated by the number of known contexts. A refiner then adds a correction indexed by
the quantized sum and the preceding bits. Both are trained online: they predict a segment, then
take a gradient step on its errors.

A *gram* is a byte and its highest-order context, packed into an integer. Bytes are processed as two
nibbles. Each context has a row of 16 cells, one per possible next nibble, so a single lookup
returns the log odds of all four bits.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverlake.llm.arrays import (
    GOLDEN,
    sliding_uint64,
    lengths_to_offsets,
    slice_by_size,
    to_byte_buffers,
    is_run_start,
)
from coverlake.llm.key_index import KeyIndex

ORDERS = (1, 2, 3, 4, 5)
MAX_ORDER = max(ORDERS)
NIBBLE_BITS = 4
ROW_CELLS = 1 << NIBBLE_BITS

_GRAM_MASK = (1 << 8 * (MAX_ORDER + 1)) - 1
_PRIOR_COUNT = 0.3
_STEPS_PER_NAT = 12

_GATES = len(ORDERS) + 1
_MAX_LOG_ODDS = 12
_LEVELS = _MAX_LOG_ODDS + 1
_CORRECTIONS = 2 * ROW_CELLS * _LEVELS
_LEARNING_RATE = np.float32(0.05)
_INITIAL_ACCUMULATOR = 100
_SEGMENT_BYTES = 256
_STRETCH_BYTES = 1 << 18
_TEXTS_PER_BATCH = 32
_GRAMS_PER_BATCH = 4096
_LOOKUPS_PER_BATCH = 1 << 15
_SORTED_AT_ONCE = 1 << 18

# Per byte value: each bit as -1 or 1, and a node id that encodes the preceding bits of its nibble.
_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)
_NIBBLE_NODES = np.arange(ROW_CELLS)[:, None] + ROW_CELLS >> [4, 3, 2, 1]
_NODES = np.hstack(
    [_NIBBLE_NODES[np.arange(256) >> 4], _NIBBLE_NODES[np.arange(256) & 15] + ROW_CELLS]
)
# Per byte value: the first refiner cell of each bit. Cells for 1 bits follow all cells for 0 bits.
_FIRST_CELLS = (_NODES * _LEVELS).astype(np.float32)
_ONE_BIT_CELL_OFFSETS = ((_SIGNS > 0) * _CORRECTIONS).astype(np.uint16)
# Maps each input of a nibble (one per order and bit) to the bit it predicts.
_INPUT_TO_BIT = np.tile(np.eye(4, dtype=np.float32), (len(ORDERS), 1))


class Weights(NamedTuple):
    """Model weights: ``mixing`` by nibble, gate and input; ``correction`` by node and level."""

    mixing: np.ndarray
    correction: np.ndarray

    @classmethod
    def untrained(cls) -> "Weights":
        """Return initial weights that average the predictors uniformly."""
        mixing = np.full((2, _GATES, 4 * len(ORDERS)), 1 / len(ORDERS), np.float32)
        return cls(mixing, np.zeros(_CORRECTIONS, np.float32))

    @classmethod
    def from_flat(cls, values: np.ndarray) -> "Weights":
        """Rebuild the weights from the output of :meth:`flat`."""
        template = cls.untrained()
        parts = np.split(values.astype(np.float32), [template.mixing.size])
        return cls(*(part.reshape(array.shape) for part, array in zip(parts, template)))

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([array.ravel() for array in self])


def extract_grams(texts: pa.Array) -> np.ndarray:
    """Return one gram per byte. Each text must start with a ``MAX_ORDER``-byte context prefix."""
    data, offsets = to_byte_buffers(texts)
    incomplete_positions = offsets[1:, None] - np.arange(1, MAX_ORDER + 1)
    return np.delete(sliding_uint64(data) & _GRAM_MASK, incomplete_positions.ravel())


def extract_distinct_grams(texts: pa.Array) -> np.ndarray:
    """Return the distinct values of :func:`extract_grams` in ascending order."""
    return _deduplicate_grams(
        np.concatenate(list(map(_deduplicate_grams, _iter_gram_batches(texts))))
    )


def factorize_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct grams and the indices that reconstruct :func:`extract_grams`."""
    batches = list(map(_factorize, _iter_gram_batches(texts)))
    grams = _deduplicate_grams(
        np.concatenate([batch_grams for batch_grams, _ in batches])
    )
    index = KeyIndex(grams)
    indices = [
        index.find(batch_grams).astype(np.int32).take(codes)
        for batch_grams, codes in batches
    ]
    return grams, np.concatenate(indices)


def _iter_gram_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    for rows in slice_by_size(pc.binary_length(texts).to_numpy(), _SORTED_AT_ONCE):
        yield extract_grams(texts[rows])


def _deduplicate_grams(grams: np.ndarray) -> np.ndarray:
    grams.sort()
    return grams.compress(is_run_start(grams))


def _factorize(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize by sorting packed (hash, index) keys. Collisions only leave duplicate grams."""
    index_mask = np.uint64((1 << len(grams).bit_length()) - 1)
    keys = grams * GOLDEN
    keys &= ~index_mask
    keys |= np.arange(len(grams), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    sort_order = keys.view(np.int64)
    sorted_grams = grams.take(sort_order)
    codes = np.empty(len(grams), np.int32)
    is_new = is_run_start(sorted_grams)
    codes[sort_order] = is_new.cumsum(dtype=np.int32) - 1
    return sorted_grams.compress(is_new), codes


def compute_cell_keys(
    grams: np.ndarray, orders: tuple[int, ...] = ORDERS
) -> np.ndarray:
    """Return the cell key for each nibble, gram and order: a context id followed by the nibble.

    The context id encodes the order, the context bytes and any first nibble, so it is unique.
    """
    byte = grams >> 8 * MAX_ORDER
    nibble_keys = np.stack([byte >> NIBBLE_BITS, 256 + byte])
    context = grams << 64 - 8 * MAX_ORDER
    cells = np.empty((*nibble_keys.shape, len(orders)), np.uint64)
    for i, order in enumerate(orders):
        np.add(
            (context >> 64 - 8 * order << 9) + (order << 56),
            nibble_keys,
            out=cells[..., i],
        )
    return cells.view(np.int64)


class OddsTable(NamedTuple):
    """Lookup table of :func:`log_odds`: full rows for frequent contexts, plus single ``rare`` cells.

    Both arrays are padded with zeros, so a missing key (index -1) resolves to even odds.
    """

    contexts: KeyIndex
    rows: np.ndarray
    rare: KeyIndex = KeyIndex(np.zeros(0, np.int64))
    rare_odds: np.ndarray = np.zeros(1, np.uint32)

    @classmethod
    def of(cls, contexts: np.ndarray, rows: np.ndarray) -> "OddsTable":
        """Build a table from exactly those contexts that meet some minimum count."""
        return cls(KeyIndex(contexts), np.pad(rows, (0, ROW_CELLS)))

    def with_rare(self, cells: np.ndarray, odds: np.ndarray) -> "OddsTable":
        """Return a copy that covers a set of grams, given the stored odds of their rare cells."""
        return self._replace(rare=KeyIndex(cells), rare_odds=np.pad(odds, (0, 1)))

    def rare_cells(self, grams: np.ndarray) -> np.ndarray:
        """Return the distinct cell keys that the grams need from infrequent contexts."""
        rare_keys = []
        for batch in np.array_split(grams, len(grams) // _LOOKUPS_PER_BATCH + 1):
            # A gram's longest context is its rarest. If that one is frequent, then all are.
            longest = compute_cell_keys(batch, (MAX_ORDER,))[1].ravel()
            cells = compute_cell_keys(
                batch[self.contexts.find(longest >> NIBBLE_BITS) < 0]
            ).ravel()
            rare_keys.append(cells[self.contexts.find(cells >> NIBBLE_BITS) < 0])
        return pa.chunked_array(rare_keys).unique().to_numpy()

    def take(self, cells: np.ndarray) -> np.ndarray:
        """Look up the log odds of each cell, defaulting to even odds for unseen contexts."""
        keys = cells.ravel()
        row = self.contexts.find(keys >> NIBBLE_BITS)
        odds = self.rows.take(row * ROW_CELLS + (keys & ROW_CELLS - 1))
        misses = np.flatnonzero(row < 0)
        odds[misses] = self.rare_odds.take(self.rare.find(keys[misses]))
        return odds.reshape(cells.shape)

    def of_grams(self, grams: np.ndarray) -> np.ndarray:
        """Return log odds by nibble, gram and order. Adjacent equal suffixes share one lookup."""
        odds = np.empty((2, len(grams), len(ORDERS)), np.uint32)
        for i, order in enumerate(ORDERS):
            is_new = is_run_start(grams >> 8 * (MAX_ORDER - order))
            run_odds = self.take(compute_cell_keys(grams.compress(is_new), (order,)))[
                ..., 0
            ]
            odds[..., i] = run_odds.take(is_new.cumsum() - 1, axis=1)
        return odds


def log_odds(counts: np.ndarray, leave_out: int = 0) -> np.ndarray:
    """Compute the log odds of a 1 for each cell's four bits, quantized to one byte per bit.

    ``counts`` must hold complete rows. With ``leave_out=1``, a cell's own occurrence is excluded,
    giving leave-one-out estimates from the rest of the corpus.
    """
    rows = counts.reshape(-1, ROW_CELLS)
    nibbles = np.arange(ROW_CELLS)
    odds = np.empty((*rows.shape, 4), np.int8)
    for bit in range(4):
        branch_counts = (
            rows.reshape(len(rows), 2 << bit, -1).sum(axis=2).astype(np.float32)
        )
        branch = nibbles >> 3 - bit
        log_count = np.log(np.maximum(branch_counts - leave_out, 0) + _PRIOR_COUNT)[
            :, branch
        ]
        log_sibling_count = np.log(branch_counts + _PRIOR_COUNT)[:, branch ^ 1]
        scaled_logits = (
            (log_count - log_sibling_count) * _SIGNS[nibbles, 4 + bit] * _STEPS_PER_NAT
        )
        odds[..., bit] = np.clip(np.rint(scaled_logits), -127, 127)
    return odds.view(np.uint32).ravel()


class Prediction(NamedTuple):
    """Per-bit predictions for a batch of bytes: log odds against the bit, and its refiner cell."""

    against: np.ndarray
    cell: np.ndarray

    def at(self, indices: np.ndarray) -> "Prediction":
        """Select the predictions for the bytes at ``indices``."""
        return Prediction(*(array.take(indices, axis=0) for array in self))


# Segment padding: a byte predicted with certainty has zero loss and zero gradient.
_CERTAIN_PREDICTION = Prediction(
    np.full((1, 8), -np.inf, np.float32), np.zeros((1, 8), np.uint16)
)


class _AdaGradOptimizer:
    """Holds parameters and updates them with AdaGrad."""

    def __init__(self, values: np.ndarray):
        self.values = values.copy()
        self._squares = np.full_like(values, _INITIAL_ACCUMULATOR)

    def _step(self, gradient: np.ndarray) -> None:
        rows = slice(len(gradient))
        gradient = gradient.astype(np.float32)
        self._squares[rows] += gradient**2
        self.values[rows] += _LEARNING_RATE * gradient / np.sqrt(self._squares[rows])


class Mixer(_AdaGradOptimizer):
    """Combines the predictors in a table with gated weights."""

    def __init__(self, table: OddsTable, weights: np.ndarray):
        super().__init__(weights)
        self._table = table

    def mix(self, grams: np.ndarray, counts: np.ndarray | None = None) -> Prediction:
        """Predict the grams' bits, then update the weights if occurrence ``counts`` are given."""
        quantized = self._table.of_grams(grams).view(np.int8)
        gate = sum(
            (quantized[..., 4 * n] != 0).view(np.int8) for n in range(len(ORDERS))
        )
        inputs = quantized * np.float32(1 / _STEPS_PER_NAT)
        weights = self.values.reshape(2 * _GATES, -1).take(
            gate + [[0], [_GATES]], axis=0
        )
        logits = np.hstack(weights * inputs @ _INPUT_TO_BIT).clip(
            -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )

        byte = (grams >> 8 * MAX_ORDER).view(np.int64)
        sign = _SIGNS.take(byte, axis=0)
        if counts is not None:
            error = np.stack(
                np.hsplit(counts[:, None] * sign / (1 + np.exp(sign * logits)), 2)
            )
            gate_mask = gate[:, None] == np.arange(_GATES)[:, None]
            self._step(gate_mask @ (inputs * np.tile(error, len(ORDERS))))
        cell = (_FIRST_CELLS.take(byte, axis=0) + (logits + _LEVELS) / 2).astype(
            np.uint16
        )
        return Prediction(
            -sign * logits, cell + _ONE_BIT_CELL_OFFSETS.take(byte, axis=0)
        )


class Refiner(_AdaGradOptimizer):
    """Refines predictions for a batch of streams, each adapting its own copy of the corrections."""

    def __init__(self, correction: np.ndarray, streams: int):
        super().__init__(np.tile(correction, (streams, 1)))
        self._unlearned = None
        n_cells = 2 * self.values.size
        self._first_cells = np.arange(
            0, n_cells, 2 * _CORRECTIONS, np.min_scalar_type(n_cells)
        )
        self._once = np.ones((1, 8 * _SEGMENT_BYTES), np.float32)

    def code(
        self, segments: Prediction, counts: np.ndarray | None = None, ended: bool = True
    ) -> np.ndarray:
        """Return the code length in bits of one segment per leading stream, then train on them.

        ``counts`` holds sample weights by stream and byte; if omitted, segments must be full and
        have unit weight. A segment may arrive in parts; gradients accumulate until it has ``ended``.
        """
        n_streams = len(segments.cell if counts is None else counts)
        bit_weights = (
            self._once
            if counts is None
            else counts.astype(np.float32).repeat(8, axis=1)
        )
        cell = (
            segments.cell.reshape(n_streams, -1) + self._first_cells[:n_streams, None]
        )
        cell = cell.astype(np.intp)
        corrections = self.values[:n_streams]
        inverse_prob = np.concatenate([corrections, -corrections], axis=1).take(
            cell, mode="wrap"
        )
        inverse_prob += segments.against.reshape(n_streams, -1)
        np.exp(inverse_prob, out=inverse_prob)
        inverse_prob += 1
        error = 1 / inverse_prob
        np.subtract(1, error, out=error)
        if counts is not None:
            error *= bit_weights

        error_sums = np.zeros((n_streams, 2, _CORRECTIONS))
        np.add.at(error_sums.ravel(), cell.ravel(), error.ravel().astype(float))
        gradient = error_sums[:, 1] - error_sums[:, 0]
        if self._unlearned is not None:
            gradient += self._unlearned[:n_streams]
        self._unlearned = None if ended else gradient
        if ended:
            self._step(gradient)
        return np.einsum(
            "ij,ij->i", bit_weights, np.log2(inverse_prob, out=inverse_prob)
        )


def fit_online(
    table: OddsTable, batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Weights:
    """Train the mixer and refiner in a single pass over ``(grams, counts)`` batches."""
    initial = Weights.untrained()
    mixer = Mixer(table, initial.mixing)
    refiner = Refiner(initial.correction, streams=1)
    for grams, counts in batches:
        refiner.code(mixer.mix(grams, counts), counts[None])
    return Weights(mixer.values, refiner.values[0])


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Chunk texts to bound memory, yielding each offset and the chunks of the texts that reach it.

    Each chunk carries the end of the previous one as its context prefix.
    """
    lengths = pc.binary_length(texts).to_numpy() - MAX_ORDER
    for start in range(0, lengths.max(initial=0), _STRETCH_BYTES):
        stop = start + MAX_ORDER + _STRETCH_BYTES
        yield start, pc.binary_slice(texts.cast(pa.binary()), start, stop).filter(
            lengths > start
        )


def compute_code_lengths(
    texts: pa.Array, table: OddsTable, weights: Weights
) -> np.ndarray:
    """Return the code length in bits of each text, excluding its context prefix.

    The refiner state is reset for each text and keeps adapting across that text's chunks.
    """
    longest_first = np.argsort(-pc.binary_length(texts).to_numpy())
    bits, refiners = np.zeros(len(texts)), {}
    for start, chunks in iter_text_chunks(texts.take(longest_first)):
        active_indices = longest_first[: len(chunks)]
        bits[active_indices] += _compute_chunk_code_lengths(
            chunks, start, table, weights, refiners
        )
    return bits


def _compute_chunk_code_lengths(
    texts: pa.Array,
    start: int,
    table: OddsTable,
    weights: Weights,
    refiners: dict[int, Refiner],
) -> np.ndarray:
    """Mix each distinct gram once, then refine the texts (sorted longest first) in batches.

    If a batch's texts may continue, its refiner is saved in ``refiners`` for the next chunk.
    """
    (grams, gram_ids), mixer = factorize_grams(texts), Mixer(table, weights.mixing)
    batches = np.array_split(grams, len(grams) // _GRAMS_PER_BATCH + 1)
    predictions = Prediction(
        *map(np.concatenate, zip(*map(mixer.mix, batches), _CERTAIN_PREDICTION))
    )

    lengths = pc.binary_length(texts).to_numpy() - MAX_ORDER
    offsets = lengths_to_offsets(lengths)
    bits = np.zeros(len(texts))
    for first in range(0, len(texts), _TEXTS_PER_BATCH):
        starts = offsets[first:, None]
        sizes = lengths[first : first + _TEXTS_PER_BATCH, None]
        refiner = (
            refiners.pop(first) if start else Refiner(weights.correction, len(sizes))
        )
        for pos in range(-(start % _SEGMENT_BYTES), lengths[first], _SEGMENT_BYTES):
            n_active = np.count_nonzero(sizes > pos)
            positions = np.arange(pos, pos + _SEGMENT_BYTES)
            indices = gram_ids.take(starts[:n_active] + positions, mode="clip")
            if pos < 0 or positions[-1] >= sizes[n_active - 1, 0]:
                indices[(positions < 0) | (positions >= sizes[:n_active])] = len(grams)
            ended = positions[-1] < _STRETCH_BYTES
            bits[first : first + n_active] += refiner.code(
                predictions.at(indices), ended=ended
            )
        if lengths[first] == _STRETCH_BYTES:
            refiners[first] = refiner
    return bits
