"""Tests for recall and precision of benchmark contamination detection. All items are synthetic."""

import math
import random
import re

import pytest
from xxhash import xxh64_intdigest

from coverlake.llm import queries
from coverlake.llm.decontamination import (
    decontaminate,
    find_contamination,
    report_contamination,
    with_blocks,
)
from coverlake.llm.window_hashes import window_fingerprints
from tests.llm.corpus import documents, make_df, generate_text, read_rows
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


def normalize_and_pad(text):
    return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.lower())))


def test_window_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    words = generate_text(1, 70).split()
    sizes = [1, 7, 21, 63]
    hashes = [xxh64_intdigest(word.encode(), 42) for word in words]

    def bitwise_majority(word_hashes):
        return sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in word_hashes) > len(word_hashes)
        )

    words_df = make_df(spark, {"words": "array<string>"}, [(words,), ([],)]).select(
        "words"
    )
    windows = collect_sorted_rows(window_fingerprints(words_df, sizes, stride=3))
    actual = [(start, size, value % 2**64) for start, size, value in windows]
    spans = [
        (start, size)
        for start in range(0, 70, 3)
        for size in sizes
        if start + size <= 70
    ]
    assert actual == [
        (start, size, bitwise_majority(hashes[start:][:size])) for start, size in spans
    ]


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_fingerprints_within_hamming_radius_share_a_block(spark, radius):
    rng, rows = random.Random(radius), []
    for pair_id in range(300):
        value = rng.getrandbits(64)
        flip_mask = sum(1 << b for b in rng.sample(range(64), radius))
        rows += [(pair_id, 7, value - 2**63), (pair_id, 7, (value ^ flip_mask) - 2**63)]
    windows_df = make_df(
        spark, {"pair": "int", "size": "int", "fingerprint": "bigint"}, rows
    )
    shared_blocks_df = (
        with_blocks(windows_df, radius)
        .groupBy("pair", "block")
        .count()
        .filter("count = 2")
    )
    assert {row[0] for row in collect_sorted_rows(shared_blocks_df)} == set(range(300))


def test_query_matches_substring_search(spark, medium_dir):
    items = [normalize_and_pad(text) for _, text in read_rows(medium_dir, "benchmark")]
    texts = {
        row[0]: normalize_and_pad(row[1]) for row in read_rows(medium_dir, "documents")
    }
    counts = sorted(
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    )
    report = collect_sorted_rows(queries.benchmark_contamination(spark, medium_dir))
    assert sum(count for _, count in counts) > 10
    assert [row[:3] for row in report] == [
        (doc_id, count > 0, count) for doc_id, count in counts
    ]


@pytest.mark.parametrize("lengths", [range(5, 14), [*range(14, 70, 3), 5000]])
def test_detects_items_of_any_length_at_any_offset(spark, lengths):
    items = [(length, generate_text(length, length)) for length in lengths]
    contaminated_rows = [
        (
            length * 10 + offset,
            f"{generate_text(0, offset)} {text.upper()} {generate_text(-1, offset % 2 * 9)}",
        )
        for length, text in items
        for offset in range(5)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        matches_df = find_contamination(
            documents(spark, contaminated_rows), make_df(spark, "benchmark", items)
        )
    matches_df = matches_df.select("document.doc_id", "item_id", "similarity")
    assert collect_sorted_rows(matches_df) == [
        (doc_id, doc_id // 10, 1) for doc_id, _ in contaminated_rows
    ]


def test_near_duplicate_similarity_is_exact(spark):
    item = generate_text(1, 54).split()
    edited = [" ".join([*item[:n], "changed", *item[n + 1 :]]) for n in range(4, 50)]
    texts = [
        " ".join(item[:44]),
        " ".join(item[:43]),
        " ".join([*item[:27], "added", *item[27:]]),
        " ".join(reversed(item)),
        *edited,
    ]
    padded_df = documents(
        spark,
        [(n, f"{generate_text(n + 9, n)} {text} z") for n, text in enumerate(texts)],
    )
    matches_df = find_contamination(
        padded_df, make_df(spark, "benchmark", [(1, " ".join(item))])
    )
    expected = [(0, 0.8), (2, 0.92), *((n, 0.9) for n in range(4, len(texts)))]
    assert (
        collect_sorted_rows(matches_df.select("document.doc_id", "similarity"))
        == expected
    )


def test_shared_template_is_downweighted(spark):
    template = generate_text(1, 45)
    benchmark_df = make_df(
        spark,
        "benchmark",
        [(n, f"{template} {generate_text(n, 9)}") for n in range(2, 12)],
    )
    docs_df = documents(
        spark,
        [(1, f"{template} {generate_text(99)}"), (2, f"{template} {generate_text(5)}")],
    )
    matches_df = find_contamination(docs_df, benchmark_df).select(
        "document.doc_id", "item_id"
    )
    assert collect_sorted_rows(matches_df) == [(2, 5)]


def test_detects_items_despite_edit_in_shared_template(spark):
    template = generate_text(1, 14).split()
    items = [[*template, *(f"own{n}x{k}" for k in range(8))] for n in range(1000)]
    edited = [
        [*item[: n % 14], "changed", *item[n % 14 + 1 :]]
        for n, item in enumerate(items)
    ]
    rows = [
        (n, f"{generate_text(n, n % 5)} {' '.join(edited[n])} z") for n in range(140)
    ]
    benchmark_df = make_df(
        spark, "benchmark", [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    matches_df = find_contamination(documents(spark, rows), benchmark_df)

    weights = [
        math.ceil(1000 * math.log1p(1000 / item_freq))
        for item_freq in [1000] * 10 + [1] * 8
    ]
    similarities = [
        1 - sum(weights[max(pos - 4, 0) : pos + 1]) / sum(weights) for pos in range(14)
    ]
    expected = [
        (n, n, pytest.approx(similarities[n % 14]))
        for n, _ in rows
        if similarities[n % 14] >= 0.8
    ]
    assert (
        collect_sorted_rows(
            matches_df.select("document.doc_id", "item_id", "similarity")
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    benchmark_df = make_df(
        spark, "benchmark", [(4, item), (3, item), (5, None), (6, ""), (7, "ba de")]
    )
    clean_rows = [(1, None), (2, ""), (3, "ba de"), (4, generate_text(2))]
    docs_df = documents(
        spark,
        [*clean_rows, *[(4, item)] * 2, (None, f"{generate_text(3, 100_000)} {item}")],
    )
    report_df = report_contamination(docs_df, find_contamination(docs_df, benchmark_df))
    assert collect_sorted_rows(report_df) == [
        (None, True, 1, 1, 3),
        *((doc_id, False, 0, 0, None) for doc_id, _ in clean_rows),
        *[(4, True, 1, 1, 3)] * 2,
    ]
    clean_df = decontaminate(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and [row[:2] for row in collect_sorted_rows(clean_df)] == clean_rows
    )


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = decontaminate(
        documents(spark, [(1, "text")]), make_df(spark, "benchmark", [])
    )
    assert clean_df.count() == 1
