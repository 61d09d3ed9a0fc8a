"""Simple-8b codec for token ids, based on Anh and Moffat, "Index compression using 64-bit words".

The top four bits of a word select how many values are packed into its other 60 bits. Ids are
encoded in word-aligned blocks. Given the block offsets, any range can be decoded independently,
and operations can be vectorized across blocks.

Each id is stored as ``id + 1``. The value 0 is an escape code for an id too large for 15 bits,
which is stored at the end of the block instead. This keeps a rare large id from increasing the
bit width of adjacent values.
"""

import numpy as np

from coverlake.llm.arrays import lengths_to_offsets

BLOCK_IDS = 512

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

_PAYLOAD_BITS = 60
_ESCAPE = 0
_ESCAPE_THRESHOLD = (1 << 15) - 1
_END_SENTINEL = 1 << 62


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids and return the packed words and the word count per block."""
    values, block_starts = _with_escapes(ids)
    selectors = _greedy_selectors(values)

    # Advance through all blocks at once, one word per step, until each reaches its end sentinel.
    is_word_start = np.zeros(len(values), bool)
    positions = block_starts
    while len(positions := positions[selectors[positions] < len(COUNTS)]):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]

    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            values[starts[word_indices] + slots] << shifts
        )
    return words, np.diff(np.searchsorted(starts, block_starts), append=len(starts))


def decode(words: np.ndarray, block_offsets: np.ndarray, count: int) -> np.ndarray:
    """Decode consecutive blocks containing ``count`` ids in total.

    ``block_offsets`` holds the word offset of each block, followed by the end of the last block.
    """
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _layout(selector)
        mask = (1 << int(WIDTHS[selector])) - 1
        values[starts[word_indices] + slots] = (words[word_indices] >> shifts) & mask

    inline_counts = np.diff(_block_ends(count), prepend=0)
    escape_counts = np.diff(starts[block_offsets]) - inline_counts
    is_inline = np.tile([True, False], len(inline_counts)).repeat(
        np.ravel([inline_counts, escape_counts], "F")
    )
    ids = values[is_inline]
    escape_indices = np.flatnonzero(ids == _ESCAPE)
    ids -= 1
    ids[escape_indices] = values[~is_inline] + _ESCAPE_THRESHOLD
    return ids


def _layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _block_ends(count: int) -> np.ndarray:
    return np.minimum(np.arange(0, count, BLOCK_IDS) + BLOCK_IDS, count)


def _with_escapes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Escape large ids and return the values to pack and the start offset of each block.

    Each block holds its inline values, then its escaped ids, then an end sentinel.
    """
    values = ids.astype(np.uint64) + 1
    ends = _block_ends(len(ids))
    escape_indices = np.flatnonzero(ids >= _ESCAPE_THRESHOLD)
    values[escape_indices] = _ESCAPE
    sentinels = np.full(len(ends), _END_SENTINEL, np.uint64)
    positions = np.concatenate([ends[escape_indices // BLOCK_IDS], ends])
    values = np.insert(
        values,
        positions,
        np.concatenate([ids[escape_indices] - _ESCAPE_THRESHOLD, sentinels]),
    )
    return values, np.append(0, np.flatnonzero(values == _END_SENTINEL) + 1)[:-1]


def _greedy_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position, or 16 at a sentinel."""
    max_widths = np.frexp(values.view(np.int64))[1].astype(np.uint8)
    selectors = np.full(len(values), len(COUNTS), np.uint8)
    window_size = 1
    for count, width in zip(COUNTS[::-1], WIDTHS[::-1]):
        # Each count is at most twice the previous one, so two smaller windows cover the larger one.
        shifted_widths = max_widths[count - window_size :]
        max_widths = np.maximum(max_widths[: len(shifted_widths)], shifted_widths)
        window_size = count
        selectors[: len(max_widths)] -= max_widths <= width
    return selectors
