"""Tests for token counts and files against full-text tokenization. Edge-case texts are synthetic."""

import os
import random
import tracemalloc
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverlake.llm import queries, simple8b
from coverlake.llm.arrays import lengths_to_offsets
from coverlake.llm.shard_format import Shard, write_shard
from coverlake.llm.token_counts import count_tokens
from coverlake.llm.token_files import read_token_files, write_token_files
from coverlake.llm.tokenizer import Encoder, TokenizerFile, default_tokenizer_path
from tests.llm.corpus import documents, generate_text, read_rows
from tests.support import nulls_first, collect_sorted_rows

TOKENIZER_PATH = default_tokenizer_path()
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = Encoder(TokenizerFile.read(TOKENIZER_PATH))

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000.,'sé×ß7語。👍\u0301\0",
    *("  ", "'re", "'ll", "word", "Word", "<|endoftext|>", "<|end"),
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def ids_of(text, library=REFERENCE_TOKENIZER):
    return library.encode(text or "", add_special_tokens=False).ids


def random_text(seed, length):
    return "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=length))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text()
    )
)
def test_cached_encoding_matches_full_text_tokenization(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a" * 3000),
    (4, "start" + " " * 700 + "end" + "\n" * 300),
    (5, "<|endoftext|>" * 90),
    (6, generate_text(6) + "語" * 900 + generate_text(7)),
    (None, generate_text(8)),
    *[(9, generate_text(9))] * 2,
    *((seed, random_text(seed, 400)) for seed in range(10, 30)),
]


@pytest.mark.parametrize(
    "file, chunk, overlap",
    [
        ("byte_bpe_50k.json", 101, 40),
        ("byte_bpe_50k.json", 64, 1),
        ("word_bpe_49k.json", 97, 48),
    ],
)
def test_chunked_counts_match_full_text_tokenization(spark, file, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text, tokenizer)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), path, chunk, overlap)
    assert collect_sorted_rows(counts_df) == sorted(expected, key=nulls_first)


def test_count_tokens_handles_long_text_and_empty_input(spark):
    text = generate_text(1, 60_000)
    assert count_tokens(
        documents(spark, [(1, text)]), TOKENIZER_PATH
    ).first().n_tokens == len(ids_of(text))
    assert collect_sorted_rows(count_tokens(documents(spark, []), TOKENIZER_PATH)) == []


def test_queries_match_reference_tokenizer(spark, small_dir):
    texts = dict(sorted(row[:2] for row in read_rows(small_dir, "documents")))
    ids = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == [
        (doc_id, len(text.encode()), len(ids[doc_id]), len(ids[doc_id]) > 1024)
        for doc_id, text in texts.items()
    ]
    starts = accumulate((len(token_ids) + 1 for token_ids in ids.values()), initial=0)
    assert collect_sorted_rows(queries.packed_token_ids(spark, small_dir)) == [
        (
            doc_id,
            start,
            len(token_ids) + 1,
            zlib.crc32(np.array([*token_ids, 2], "<u4")),
        )
        for (doc_id, token_ids), start in zip(ids.items(), starts)
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.randoms(),
)
def test_simple8b_round_trips_arbitrary_ids(segment_specs, rng):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    segments = [
        np_rng.integers(1 << bits, size=length) for bits, length in segment_specs
    ]
    ids = np.concatenate([[], *segments]).astype(np.uint32)
    words, words_per_block = simple8b.encode(ids)
    assert (
        simple8b.decode(words, lengths_to_offsets(words_per_block), len(ids)).tolist()
        == ids.tolist()
    )


def test_simple8b_selectors_and_escapes():
    def encode_to_hex(*ids):
        return [f"{word:016x}" for word in simple8b.encode(np.array(ids, np.uint32))[0]]

    assert encode_to_hex(*[0] * 60) == ["2fffffffffffffff"]
    assert encode_to_hex(0, 1, 2, 3, 0xFFE) == ["bfff004003002001"]
    assert encode_to_hex(4, 32_767 + 9) == ["d000090000000005"]
    assert encode_to_hex(*[32_767] * 180) == ["0000000000000000", "1000000000000000"]


def test_token_files_contain_all_rows_in_order(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (40, generate_text(40, 60_000))]
    output_dir = tmp_path / "token files é"
    write_token_files(
        documents(spark, rows[::-1]), str(output_dir), TOKENIZER_PATH, 7, shards=4
    )
    shard_paths = sorted(output_dir.glob("*.s8b"))
    # Simulate a truncated shard left behind by a lost executor.
    (output_dir / "shard-0000000-lost.s8b").write_bytes(
        shard_paths[0].read_bytes()[:-8]
    )

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = [
        (doc_id, [*ids_of(text), 7]) for doc_id, text in sorted(rows, key=nulls_first)
    ]
    assert len(shard_paths) > 2
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == list(
        lengths_to_offsets([len(ids) for _, ids in expected])[:-1]
    )

    last_shard = Shard(pa.OSFile(str(shard_paths[-1])))
    assert (
        last_shard.ids(*last_shard.doc_offsets[-2] + [700, 1800]).tolist()
        == expected[-1][1][700:1800]
    )
    with pytest.raises(ValueError, match="not a complete file"):
        Shard(pa.OSFile(str(output_dir / "shard-0000000-lost.s8b")))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), TOKENIZER_PATH, 7)


def test_empty_input_writes_no_documents(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_PATH, 2)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []


def test_write_shard_peak_memory_is_bounded(tmp_path):
    ids = np.arange(4_000_001, dtype=np.uint32) % 50_000
    batch = pa.array([7]), pa.ListArray.from_arrays([0, len(ids)], ids)
    tracemalloc.start()
    try:
        with pa.OSFile(str(tmp_path / "shard"), "w") as sink:
            write_shard(sink, [batch])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * ids.nbytes
    with pa.OSFile(str(tmp_path / "shard")) as source:
        assert np.array_equal(Shard(source).ids(0, len(ids)), ids)


def test_encoder_cache_is_not_rehashed_per_batch(monkeypatch):
    encoder = Encoder(TokenizerFile.read(TOKENIZER_PATH))
    value_set_sizes = []
    original_index_in = pa.compute.index_in
    encoder.encode(pa.array([generate_text(1, 5000)]))

    def spy_index_in(values, value_set):
        value_set_sizes.append(len(value_set))
        return original_index_in(values, value_set)

    monkeypatch.setattr(pa.compute, "index_in", spy_index_in)
    assert encoder.encode(pa.array([generate_text(2, 20)])).to_pylist() == [
        ids_of(generate_text(2, 20))
    ]
    assert max(value_set_sizes) < 30
