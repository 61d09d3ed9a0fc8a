"""Run a Hugging Face ``tokenizers`` tokenizer in Spark tasks."""

import codecs
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coverlake.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    slice_by_size,
    to_byte_buffers,
)

DEFAULT_FILE = "byte_bpe_50k.json"

TEXT_BYTES_PER_BATCH = 4 << 20
"""Target number of text bytes per :meth:`Encoder.encode` call."""

_ENCODE_BYTES_PER_BATCH = 1 << 15
_MAX_CACHE_BYTES = 48 << 20

# A text may be split into pieces immediately before these characters.
_WHITESPACE = " \n"
_PUNCTUATION = ",."

# A piece of Latin letters is a single word, so it can skip pre-tokenization.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Byte-level models map visible Latin-1 bytes to themselves and the rest to U+0100 and above.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@dataclass(frozen=True)
class TokenizerFile:
    """Serialized tokenizer sent to executors, with truncation, padding and end tokens disabled.

    ``reach`` is the maximum distance, in characters, over which splitting a text can change its
    word boundaries. ``has_pieces`` is true for a plain byte-level tokenizer, whose words are
    guaranteed to end at the split points used by :class:`Encoder`.
    """

    definition: str
    reach: int
    has_pieces: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Load a tokenizer ``.json`` file. Only the driver needs access to the path."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config |= dict.fromkeys(("truncation", "padding", "post_processor"))
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_pieces = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(token["content"].isalpha() for token in added_tokens)
            and not any(
                token["rstrip"] or token["single_word"] for token in added_tokens
            )
            and not any(
                set(token["content"]) & set(_WHITESPACE + _PUNCTUATION)
                for token in added_tokens
            )
        )
        # A split can break an added token or a contraction like 're, including its leading space.
        reach = max((len(token["content"]) for token in added_tokens), default=0) + len(
            " 're"
        )
        return cls(json.dumps(config), reach, has_pieces)


class Encoder:
    """Tokenizer wrapper that caches ids per distinct piece and matches the library's output.

    A byte-level tokenizer splits text into words and never merges across them. A word always ends
    where whitespace follows non-whitespace, and where a comma or period follows a letter. The
    pieces between these boundaries repeat often, so their ids are cached up to a memory limit.
    """

    def __init__(self, file: TokenizerFile):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._library = Tokenizer.from_str(file.definition)
        self._has_pieces = file.has_pieces
        self._known = pa.schema(
            {"piece": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must not be null."""
        if not self._has_pieces:
            return _encode_in_batches(self._of_texts, texts)
        data, text_offsets = to_byte_buffers(texts)
        piece_offsets = _piece_offsets(data, text_offsets)
        pieces = from_byte_buffers(data, piece_offsets, pa.string()).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        token_offsets = ids.offsets.take(np.searchsorted(piece_offsets, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def boundaries(self, text: str) -> dict[int, int]:
        """Map each word's character offset, and ``len(text)``, to the token count before it."""
        encoding = self._library.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1)).tolist()
        return {offsets[index][0]: index for index in word_starts} | {
            len(text): len(offsets)
        }

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for each piece, encoding only cache misses.

        The lookup hash table is built from ``pieces`` rather than the cache, to keep it small.
        """
        positions = pc.index_in(self._known["piece"], pieces)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        is_word = np.asarray(
            pc.match_substring_regex(pieces.take(miss_indices), _SINGLE_WORD_PATTERN)
        )
        word_indices = miss_indices[is_word]
        other_indices = miss_indices[~is_word]

        new_pieces = pieces.take(word_indices), pieces.take(other_indices)
        new_ids = pa.concat_arrays(
            list(map(_encode_in_batches, (self._of_words, self._of_texts), new_pieces))
        )
        new_entries = pa.table({"piece": pa.concat_arrays(new_pieces), "ids": new_ids})
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        return ids.take(
            np.argsort(np.concatenate([hit_indices, word_indices, other_indices]))
        )

    def _of_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _of_words(self, words: list[str]) -> list[list[int]]:
        byte_level_text = codecs.charmap_decode(
            "\n".join(words).encode(), "strict", _BYTE_TO_UNICODE
        )[0]
        word_tokens = map(
            self._library.model.tokenize,
            byte_level_text.split(_BYTE_TO_UNICODE[ord("\n")]),
        )
        return [[token.id for token in tokens] for tokens in word_tokens]


def _encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.ListArray:
    encoded = [pa.array([], pa.list_(pa.uint32()))]
    for batch_slice in slice_by_size(
        pc.binary_length(texts).to_numpy(), _ENCODE_BYTES_PER_BATCH
    ):
        ids = encode(texts[batch_slice].to_pylist())
        offsets = lengths_to_offsets(list(map(len, ids))).astype(np.int32)
        encoded.append(
            pa.ListArray.from_arrays(offsets, np.fromiter(chain(*ids), np.uint32))
        )
    return pa.concat_arrays(encoded)


def _is_any(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == code for code in characters.encode()])


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1 or E2, or is the sequence E3 80 80.
    may_follow_space = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 == 0xE1)
    may_follow_space |= (prev3 == 0xE2) | ((prev3 == 0xE3) & (prev1 == 0x80))
    follows_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_boundary = (
        _is_any(current, _WHITESPACE) & ~may_follow_space
        | _is_any(current, _PUNCTUATION) & follows_letter
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
