"""Tests for the unigram model against reference counts and the context-mixing model on unseen text."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from coverlake.llm import context_mixing, queries
from coverlake.llm.arrays import GOLDEN
from coverlake.llm.context_mixing import Weights, compute_code_lengths
from coverlake.llm.key_index import KeyIndex
from coverlake.llm.language_model import (
    fit_language_model,
    score_texts,
    serialize_tokens,
)
from coverlake.llm.word_counts import tokenize
from tests.llm.corpus import LARGE_DATA_CONF, documents, generate_text, read_rows
from tests.support import nulls_first, collect_sorted_rows, settings


def compute_reference_scores(train_rows, eval_rows):
    """Return sorted (doc_id, token count, known token count, training token count, score) rows."""

    def split_tokens(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for _, text in train_rows for token in split_tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_by_doc = [
        (doc_id, [counts[token] for token in split_tokens(text)])
        for doc_id, text in eval_rows
    ]
    scores = (
        sum(math.log10((count + 0.1) / smoothed_total) for count in freqs)
        for _, freqs in freqs_by_doc
    )
    rows = [
        (doc_id, len(freqs), np.count_nonzero(freqs), counts.total())
        for doc_id, freqs in freqs_by_doc
    ]
    return sorted(
        ((*row, round(score, 5)) for row, score in zip(rows, scores)), key=nulls_first
    )


def test_query_matches_reference_scores(spark, small_dir):
    rows = [row[:2] for row in read_rows(small_dir, "documents")]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scored = collect_sorted_rows(queries.language_model_scores(spark, small_dir))
    assert [
        (row[0], *row[2:5], round(row[5], 5)) for row in scored
    ] == compute_reference_scores(train_rows, rows)
    assert {row[0] for row in scored if not row[1]} == {
        doc_id for doc_id, _ in train_rows
    }
    assert all(row[6] < 0 for row in scored)
    assert np.median([row[7] for row in scored if row[1]]) < 2.7


TRAINING_ROWS = [
    (n, f"{generate_text(n, 300)} The quick brown fox jumps.") for n in range(40)
] + [(None, None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS), frequent_bytes=4000)


def bits_of(model, *texts, weights=None):
    serialized = serialize_tokens(tokenize(pa.array(texts)))
    return compute_code_lengths(serialized, model.table.value, weights or model.weights)


def test_scores_edge_case_rows_with_frequent_and_rare_words(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "E e É\xa0ba\vBA"),
        *[(5, generate_text(77))] * 2,
    ]
    rows.append((6, generate_text(78, 40_000)))
    scored_df = score_texts(documents(spark, rows), model)
    select_exprs = (
        "doc_id",
        "n_tokens",
        "n_known",
        str(model.words.tokens),
        "round(base_score, 5)",
    )
    assert 0 < len(model.words.frequent) < model.words.distinct
    assert collect_sorted_rows(
        scored_df.selectExpr(*select_exprs)
    ) == compute_reference_scores(TRAINING_ROWS, rows)

    expected = [-bits_of(model, text or "")[0] * math.log10(2) for _, text in rows]
    assert sorted(row.score for row in scored_df.collect()) == pytest.approx(
        sorted(expected), rel=1e-5
    )


@pytest.mark.parametrize("words", [0, 3, 200])
def test_next_byte_probabilities_sum_to_one(model, words):
    prefix = b"EEEE " + generate_text(99, words).lower().encode()
    texts = pa.array([prefix, *(prefix + bytes([byte]) for byte in range(256))])
    bits = compute_code_lengths(texts, model.table.value, model.weights)
    assert np.sum(2 ** (bits[0] - bits[1:])) == pytest.approx(1, abs=1e-3)


def test_training_and_context_reduce_code_length(model):
    unseen = generate_text(100, 600)
    shuffled = "".join(random.Random(1).sample(unseen, len(unseen)))
    assert bits_of(model, unseen) < bits_of(model, unseen, weights=Weights.untrained())
    assert bits_of(model, unseen) < bits_of(model, shuffled) / 2
    assert (
        bits_of(model, "quick brown fox jumps.")
        < bits_of(model, "fox brown quick jumps.") - 10
    )


def test_code_length_decreases_as_refiner_adapts(model):
    marginal_bits = np.diff(
        bits_of(model, *("xyzzy 12 " * 200 * repeats for repeats in range(4)))
    )
    assert marginal_bits[0] > marginal_bits[1] > marginal_bits[2]


def test_chunking_scores_each_byte_once_and_preserves_context(model, monkeypatch):
    texts = generate_text(101, 30), generate_text(102, 3)
    unchunked_bits = bits_of(model, *texts)
    monkeypatch.setattr(context_mixing, "_STRETCH_BYTES", 7)
    assert bits_of(model, *texts) == pytest.approx(unchunked_bits, rel=1e-5)


@pytest.mark.parametrize("stretch", [100, 512, 700])
def test_refiner_state_persists_across_chunks(model, monkeypatch, stretch):
    texts = [f"{generate_text(n, 9)} xyzzy {n} " * (n * 7 % 40) for n in range(70)]
    unchunked_bits = bits_of(model, *texts)
    monkeypatch.setattr(context_mixing, "_STRETCH_BYTES", stretch)
    assert bits_of(model, *texts) == pytest.approx(unchunked_bits, rel=1e-5)


def random_letters(seed, alphabet, length):
    """Generate a random test string in which nearly every high-order context is unseen."""
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_unseen_contexts_have_no_counts(model):
    unseen = pa.array([random_letters(seed, "0123456789", 6) for seed in range(500)])
    bits = compute_code_lengths(unseen, model.table.value, Weights.untrained())
    assert bits.tolist() == [8] * len(unseen)


@pytest.mark.parametrize("most", [0, 300])
def test_all_contexts_are_retained_regardless_of_broadcast_limit(spark, model, most):
    contexts = set()
    for text in serialize_tokens(
        tokenize(pa.array([text or "" for _, text in TRAINING_ROWS]))
    ).to_pylist():
        data = text.encode()
        for end, order in product(range(5, len(data)), range(1, 6)):
            contexts |= {
                (data[end - order : end], high_nibble)
                for high_nibble in (None, data[end] >> 4)
            }
    rows = [
        *TRAINING_ROWS[-4:],
        (50, generate_text(50, 60_000)),
        (51, random_letters(1, "abdeéikou .", 5000)),
    ]
    with settings(spark, LARGE_DATA_CONF):
        capped_model = fit_language_model(
            documents(spark, TRAINING_ROWS), frequent_contexts=most
        )
        scores = dict(
            score_texts(documents(spark, rows), capped_model)[
                "doc_id", "score"
            ].collect()
        )
    num_broadcast = len(capped_model.table.value.rows) // context_mixing.ROW_CELLS - 1
    assert num_broadcast <= most and num_broadcast + capped_model.rare.count() == len(
        contexts
    )
    expected = {
        doc_id: -bits_of(model, text or "")[0] * math.log10(2) for doc_id, text in rows
    }
    assert scores == pytest.approx(expected, rel=1e-6)


def test_ngrams_with_common_suffix_share_context_lookups(model, monkeypatch):
    text = random_letters(1, "abdeiko", 100_000)
    lookup_counts = []
    original_find = KeyIndex.find

    def spy_find(index, keys):
        lookup_counts.append(len(keys) * (index is model.table.value.contexts))
        return original_find(index, keys)

    monkeypatch.setattr(KeyIndex, "find", spy_find)
    bits_of(model, text)
    assert 0 < sum(lookup_counts) < 4 * len({text[n : n + 6] for n in range(len(text))})


@pytest.mark.parametrize("multiplier", [GOLDEN, np.uint64(0)])
def test_ngram_factorization_is_exact_despite_hash_collisions(monkeypatch, multiplier):
    monkeypatch.setattr(context_mixing, "GOLDEN", multiplier)
    monkeypatch.setattr(context_mixing, "_SORTED_AT_ONCE", 1000)
    texts = serialize_tokens(
        tokenize(pa.array([generate_text(n, 20 * n) for n in range(20)]))
    )
    ngrams, inverse_indices = context_mixing.factorize_grams(texts)
    expected = np.unique_inverse(context_mixing.extract_grams(texts))
    assert (ngrams.tolist(), inverse_indices.tolist()) == tuple(
        part.tolist() for part in expected
    )


def test_handles_empty_training_set(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(score_texts(documents(spark, []), empty_model)) == []
    row = score_texts(documents(spark, [(1, "some text")]), empty_model).first()
    assert (row.bits_per_byte, row.n_known, row.base_score) == (8, 0, 0)
