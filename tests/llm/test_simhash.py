"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coverlake.llm import queries
from coverlake.llm.pigeonhole import (
    Partition,
    allocate_thresholds,
    group_bits,
    link_fingerprints,
    choose_partition_count,
)
from coverlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from coverlake.sources.scratch import materialize
from tests.llm.corpus import (
    LARGE_DATA_CONF,
    documents,
    make_df,
    generate_text,
    read_rows,
    brute_force_components,
)
from tests.support import NO_COALESCE_CONF, collect_sorted_rows, settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    fingerprints = {row[0]: reference_fingerprint(row[1]) for row in rows}
    cluster_ids = brute_force_components(fingerprints, find_near_pairs(fingerprints, 2))
    return sorted(
        (doc_id, f"{value:016x}", cluster_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(read_rows(small_dir, "documents"))
    assert (
        collect_sorted_rows(queries.near_duplicate_texts(spark, small_dir)) == expected
    )


def test_clusters_edge_case_texts_and_chained_edits(spark):
    words = generate_text(1, 1200).split()
    edit_chain = [" ".join(words[start : start + 1100]) for start in range(0, 60, 2)]
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\v",
        "É b",
        "é b",
        "a\xa0b c",
        generate_text(2, 70_000),
    ]
    rows = list(enumerate([*edge_cases, *edit_chain]))
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_rows(
            find_near_duplicates(documents(spark, rows))
        ) == brute_force_clusters(rows)


def test_fingerprint_handles_words_spanning_chunk_boundaries():
    text = f"one two {'x' * 2_500_000} three{' ' * 2_500_000}four five six"
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("distance, tile_side", [(0, 1024), (2, 16), (5, 64)])
def test_components_are_exact_for_skewed_and_correlated_fingerprints(
    spark, distance, tile_side
):
    rng = random.Random(distance)

    def flip_random_bits(base, bits, num_flips):
        return base ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    uniform = [rng.getrandbits(64) for _ in range(200)]
    clustered = [
        flip_random_bits(uniform[0], range(3, 64, 2), rng.randint(3, 9))
        for _ in range(1500)
    ]
    neighbors = [
        flip_random_bits(value, range(64), rng.randint(1, distance + 1))
        for value in uniform
    ]
    fingerprints = {
        value - 2**63: value - 2**63 for value in uniform + clustered + neighbors
    }

    nodes_df = materialize(
        make_df(spark, {"node": "bigint"}, zip(fingerprints)).select("node")
    )
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}
    ):
        edges = collect_sorted_rows(link_fingerprints(nodes_df, distance, tile_side))
    expected = brute_force_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )
    assert brute_force_components(fingerprints, edges) == expected


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(1).random((4, 5, 30)).cumsum(axis=1)
    splits = [split for split in product(range(5), repeat=4) if sum(split) == 4]
    for node_costs, thresholds in zip(costs.T, allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            splits, key=lambda split: node_costs[split, range(4)].sum()
        )


def test_skewed_partition_is_skipped():
    partition = Partition(tuple(range(16)))
    histograms = np.ones((3, 1 << 16))
    histograms[1, 0] = 1e6
    costs = np.array(
        [partition.costs(histogram, 2)[:, [0, 0xFFFF]] for histogram in histograms]
    )
    hot_key_thresholds, normal_thresholds = allocate_thresholds(costs).T.tolist()
    assert (hot_key_thresholds[1], sorted(hot_key_thresholds), normal_thresholds) == (
        -1,
        [-1, 0, 1],
        [0, 0, 0],
    )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(2)
    bits = (
        np.tile(rng.integers(2, size=(2000, 4)), 16) ^ (rng.random((2000, 64)) < 0.1)
    ) * 1.0
    partitions = group_bits(bits.T @ bits / len(bits), 4)
    assert {partition.bits for partition in partitions} == {
        tuple(range(n, 64, 4)) for n in range(4)
    }


def test_partition_count_decreases_with_corpus_size():
    assert [choose_partition_count(10**power, 2) for power in (3, 5, 8, 11)] == [
        4,
        3,
        3,
        2,
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (3, generate_text(1)),
        (2, generate_text(1).upper().replace("É", "é")),
        (None, generate_text(1)),
    ]
    rows += [
        (5, generate_text(2), "en"),
        (5, generate_text(2), "de"),
        (5, generate_text(3)),
        (None, generate_text(4)),
    ]
    docs_df = documents(spark, [*rows, (8, None), (7, "")])
    deduped_df = drop_near_duplicates(docs_df)
    expected = [
        (None, generate_text(4)),
        rows[1],
        (5, generate_text(2)),
        (5, generate_text(3)),
        (7, ""),
    ]
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        (row[:2] for row in collect_sorted_rows(deduped_df)), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []
