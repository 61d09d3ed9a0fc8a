"""Near-duplicate document detection using SimHash fingerprints.

Each text is reduced to a fingerprint during the scan. Fingerprints are deduplicated before the
:mod:`pigeonhole` search, so a group of exact duplicates costs no more than one document.
"""

import re
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coverlake.llm.buckets import with_component_min
from coverlake.llm.pigeonhole import BITS, link_fingerprints
from coverlake.llm.tables import (
    DOCUMENT,
    document_key,
    semi_join_documents,
    anti_join_documents,
)
from coverlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max
# Long texts are split into words in chunks of about 1 MB.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,1000000}\S*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed integer: the bitwise majority of the XXH64 shingle hashes.

    A bit is set only if it is set in more than half of the hashes. Words are split on ASCII
    whitespace and only A-Z is lowercased. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = chain.from_iterable(
        match[0].lower().split() for match in _CHUNK_PATTERN.finditer(text)
    )
    first_shingle = list(islice(words, shingle_words))
    iterators = tee(chain(first_shingle, words), len(first_shingle))
    shifted_words = (
        islice(iterator, offset, None) for offset, iterator in enumerate(iterators)
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component, and is
    null only if all of its ids are null. Null and empty texts have fingerprint 0 and are linked
    like any other text. Other columns are ignored.
    """
    return _find_components(documents, shingle_words, max_distance).select(
        f"{DOCUMENT}.doc_id",
        F.lower(F.lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"),
        F.col("smallest.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per :func:`find_near_duplicates` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Ties are broken by text hash, then by row hash.
    """
    duplicate_keys = materialize(
        _find_components(documents, shingle_words, max_distance)
        .groupBy(DOCUMENT, (F.col(DOCUMENT) == F.col("smallest")).alias("is_kept"))
        .count()
        .filter(~F.col("is_kept") | (F.col("count") > 1))
    )
    unique_rows = anti_join_documents(documents, duplicate_keys)
    tied_keys = duplicate_keys.filter("is_kept")
    if tied_keys.isEmpty():
        return unique_rows
    tied_rows = semi_join_documents(documents, tied_keys).select(
        document_key(), F.struct("*").alias("row")
    )
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row")))
    return unique_rows.union(
        tied_rows.groupBy(DOCUMENT).agg(canonical_row.alias("row")).select("row.*")
    )


def _find_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    node = simhash(F.col("text").cast("binary")).alias("node")
    doc_fingerprints = materialize(documents.select(document_key(), node))
    edges = link_fingerprints(
        materialize(doc_fingerprints.select("node").distinct()), max_distance
    )
    return with_component_min(doc_fingerprints, edges, DOCUMENT)
