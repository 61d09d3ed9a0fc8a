"""Binary file format for a shard of token ids. All values are little-endian 64-bit words:

====================  ================================================================
words                 concatenated token ids of all documents, as Simple-8b blocks
block offsets         word offset of each block, then the total word count
document offsets      token offset of each document, then the total token count
document ids          one per document, with nulls stored as 0
null id indices       indices of the documents whose id is null
footer                lengths of the five sections above, then the format signature
====================  ================================================================
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from coverlake.llm import simple8b
from coverlake.llm.arrays import lengths_to_offsets
from coverlake.llm.simple8b import BLOCK_IDS

_SIGNATURE = int.from_bytes(b"S8BTOK01", "little")
_FOOTER_WORDS = 6
_WORD = np.dtype("<i8")
_IDS_PER_BATCH = 512 * BLOCK_IDS


def write_shard(
    sink: pa.NativeFile, documents: Iterable[tuple[pa.Array, pa.ListArray]]
) -> int:
    """Write batches of (document ids, token ids) and return the total token count."""
    block_word_counts = []
    doc_lengths = []
    doc_id_batches = []

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, max(len(ids), 1), _IDS_PER_BATCH):
            words, words_per_block = simple8b.encode(
                ids[start : start + _IDS_PER_BATCH]
            )
            sink.write(words.astype(_WORD))
            block_word_counts.append(words_per_block)

    buffer = np.empty(0, np.uint32)
    for doc_ids, tokens in documents:
        # Copy the ids, since a slice would keep the batch's texts in memory.
        doc_id_batches.append(pa.concat_arrays([doc_ids]))
        doc_lengths.append(tokens.value_lengths().to_numpy())
        buffer = np.concatenate([buffer, tokens.flatten()])
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK_IDS * BLOCK_IDS])
        write_blocks(full_blocks)
    write_blocks(buffer)

    block_offsets = lengths_to_offsets(np.concatenate(block_word_counts))
    doc_offsets = lengths_to_offsets(np.concatenate(doc_lengths))
    doc_ids = pa.concat_arrays(doc_id_batches)
    index = [
        block_offsets,
        doc_offsets,
        doc_ids.fill_null(0),
        np.flatnonzero(doc_ids.is_null()),
    ]
    footer = [block_offsets[-1], *map(len, index), _SIGNATURE]
    sink.write(np.concatenate([*index, footer]).astype(_WORD))
    return int(doc_offsets[-1])


class Shard:
    """Shard file reader that loads the index eagerly and token ids on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() // _WORD.itemsize - _FOOTER_WORDS
        footer = (
            self._read(footer_offset, footer_offset + _FOOTER_WORDS)
            if footer_offset > 0
            else [None]
        )
        if footer[-1] != _SIGNATURE or sum(footer[:-1]) != footer_offset:
            raise ValueError("This is not a complete file of token ids.")
        index = np.split(self._read(footer[0], footer_offset), np.cumsum(footer[1:-2]))
        self._block_offsets, self.doc_offsets, doc_ids, null_indices = index
        self.doc_ids = pa.array(
            doc_ids, mask=np.isin(np.arange(len(doc_ids)), null_indices)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, reading only the blocks needed."""
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        offsets = self._block_offsets[start_block : stop_block + 1]
        count = (
            min(stop_block * BLOCK_IDS, self.doc_offsets[-1]) - start_block * BLOCK_IDS
        )
        words = self._read(offsets[0], offsets[-1]).view("<u8")
        ids = simple8b.decode(words, offsets - offsets[0], count)
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]

    def _read(self, start: int, stop: int) -> np.ndarray:
        word_size = _WORD.itemsize
        return np.frombuffer(
            self._source.read_at((stop - start) * word_size, start * word_size), _WORD
        )
