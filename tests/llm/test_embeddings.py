"""Tests for near-duplicate vector detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from coverlake.llm import queries
from coverlake.llm.cross_polytope import HashFamily, hadamard_transform, unit
from coverlake.llm.embeddings import find_near_vectors
from tests.llm.corpus import LARGE_DATA_CONF, make_df, read_rows, brute_force_components
from tests.support import collect_sorted_rows, settings


def rotate_vectors(vectors, cosine, rng):
    """Randomly rotate unit vectors to exactly the given cosine similarity with the originals."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = unit(vectors.astype(np.float32).astype(float))
    adjacency = (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels)
    cluster_ids = brute_force_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    neighbor_counts = dict(zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist()))
    return sorted(
        (n, neighbor_counts[n], cluster_ids[n], n == cluster_ids[n])
        for n in neighbor_counts
    )


def test_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (a & b).bit_count() for a in range(16)] for b in range(16)])
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("dimensions, vectors", [(5, 1000), (64, 10**4), (100, 10**10)])
def test_lsh_reaches_target_recall_at_threshold(dimensions, vectors):
    rng = np.random.default_rng(1)
    family = HashFamily.design(dimensions, vectors, 0.93, recall=0.99, probes=6, seed=0)
    originals = unit(rng.normal(size=(1000, dimensions)))
    collisions = (
        family.buckets(originals)
        == family.buckets(rotate_vectors(originals, 0.93, rng))[..., :1]
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.975


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = unit(rng.normal(size=(600, 64)))
    rotated = rotate_vectors(
        originals, np.repeat([[0.9301], [0.9299], [0.99]], 200, axis=0), rng
    )
    labels = [0] * 1000 + [1] * 200
    rows = list(zip(range(1200), np.vstack([originals, 5 * rotated]).tolist(), labels))
    actual = collect_sorted_rows(find_near_vectors(make_df(spark, "embeddings", rows)))
    expected = brute_force_duplicates(rows)
    assert all(
        row == expected_row or row[1] == 0
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 0


def test_counts_are_exact_for_dense_clusters_and_duplicates(spark):
    rng = np.random.default_rng(3)
    centroids = unit(rng.normal(size=(2, 48))).repeat(400, axis=0)
    clustered = rotate_vectors(centroids, np.cos(rng.uniform(0, 0.4, (800, 1))), rng)
    vectors = np.vstack(
        [clustered, clustered[:1].repeat(300, axis=0), rng.normal(size=(200, 48))]
    )
    rows = list(zip(rng.permutation(1300).tolist(), vectors.tolist(), [7] * 1300))
    with settings(spark, LARGE_DATA_CONF):
        result_df = find_near_vectors(
            make_df(spark, "embeddings", rows), recall=1 - 1e-8, tile_side=50
        )
        assert collect_sorted_rows(result_df) == brute_force_duplicates(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [
        (None, [1e-30, 2e-30], 1),
        (30, [1e30, 2e30], 1),
        *[(31, [1.0, 2.1], 1)] * 2,
    ]
    assert collect_sorted_rows(
        find_near_vectors(make_df(spark, "embeddings", rows))
    ) == [
        (None, 3, 30, False),
        *singletons,
        (30, 3, 30, True),
        *[(31, 3, 30, False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_vectors(make_df(spark, "embeddings", []))) == []
    )


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_duplicates(read_rows(small_dir, "embeddings"))
    assert (
        collect_sorted_rows(queries.near_duplicate_vectors(spark, small_dir))
        == expected
    )
