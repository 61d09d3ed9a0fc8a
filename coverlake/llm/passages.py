"""Split texts into passages and extract a fixed-length feature vector for each.

The features are the input to the learned encoder: character-class bigrams, word lengths, hashed
word frequencies, and repetition rates.
"""

import string

import numpy as np
import pyarrow as pa

from coverlake.llm.arrays import (
    GOLDEN,
    from_byte_buffers,
    sliding_uint64,
    to_byte_buffers,
    expand_runs,
)

PASSAGE_BYTES = 512

# Character classes. Unlisted bytes, mostly lowercase letters, form one additional class.
_CHAR_CLASSES = (
    " \t",
    "\n\r\v\f",
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "\"'()-:;",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_LAST_WHITESPACE_CLASS = 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ],
    np.uint8,
)
_LONG_WORD = 12
_WORD_HASH_BITS = 5


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each full text evenly; return the passages and their count per text (at least 1)."""
    data, offsets = to_byte_buffers(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text_ids, positions = expand_runs(counts)
    starts = offsets[text_ids] + lengths[text_ids] * positions // counts[text_ids]
    return from_byte_buffers(data, np.append(starts, len(data)), pa.binary()), counts


def extract_features(passages: pa.Array) -> np.ndarray:
    """Return one feature row per passage, square-root transformed to stabilize the variance."""
    data, offsets = to_byte_buffers(passages)
    lengths = np.diff(offsets)
    byte_passage_ids = np.repeat(np.arange(len(passages)), lengths)
    char_class = _BYTE_TO_CLASS[data]
    prev_class = np.roll(char_class, 1)
    next_class = np.roll(char_class, -1)
    prev_class[offsets[:-1][lengths > 0]] = next_class[offsets[1:][lengths > 0] - 1] = 0

    in_word = char_class > _LAST_WHITESPACE_CLASS
    word_starts = np.flatnonzero(in_word & (prev_class <= _LAST_WHITESPACE_CLASS))
    word_lengths = (
        np.flatnonzero(in_word & (next_class <= _LAST_WHITESPACE_CLASS))
        + 1
        - word_starts
    )
    shift = (8 * np.maximum(8 - word_lengths, 0)).astype(np.uint64)
    word_hashes = (
        sliding_uint64(data)[word_starts] << shift >> shift
    ) * GOLDEN + word_lengths.view(np.uint64)
    word_passage_ids = byte_passage_ids[word_starts]

    def compute_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * num_bins + values, minlength=len(passages) * num_bins
        )
        counts = counts.reshape(-1, num_bins).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    prev_hashes = np.roll(word_hashes, 1) * (np.diff(word_passage_ids, prepend=-1) == 0)
    features = [
        compute_frequencies(
            byte_passage_ids,
            prev_class * _NUM_CHAR_CLASSES + char_class,
            _NUM_CHAR_CLASSES**2,
        ),
        compute_frequencies(
            word_passage_ids, np.minimum(word_lengths, _LONG_WORD) - 1, _LONG_WORD
        ),
        compute_frequencies(
            word_passage_ids,
            (word_hashes >> (64 - _WORD_HASH_BITS)).view(np.int64),
            1 << _WORD_HASH_BITS,
        ),
        compute_frequencies(word_passage_ids, word_hashes == prev_hashes, 2),
        compute_frequencies(
            word_passage_ids, _is_duplicate(word_passage_ids, word_hashes), 2
        ),
        compute_frequencies(
            word_passage_ids,
            _is_duplicate(word_passage_ids, word_hashes + 3 * prev_hashes),
            2,
        ),
        (lengths[:, None] / PASSAGE_BYTES).astype(np.float32),
    ]
    return np.sqrt(np.hstack(features))


def _is_duplicate(passage_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Flag all but one occurrence of each value within a passage."""
    keys = (passage_ids.view(np.uint64) << 40) | (values * GOLDEN >> 24)
    order = np.argsort(keys)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[1:]] = np.diff(keys[order]) == 0
    return is_duplicate
