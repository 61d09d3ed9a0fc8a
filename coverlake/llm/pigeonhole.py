"""Link all 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

See Qin et al., "GPH: Similarity search in Hamming space" (2018). Split the bits into m partitions
and assign them thresholds of at least -1 that sum to distance - m + 1. For any two fingerprints
within the distance, at least one partition then differs by no more than its threshold. Any such
allocation finds all neighbours, so each fingerprint uses the one with the fewest estimated
candidates.

Correlated bits are grouped into the same partition. This concentrates skew in a few partitions,
which fingerprints in hot buckets can then skip.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm.arrays import GOLDEN, Batches
from coverlake.llm.buckets import ENTRY_SCHEMA, TILE_SIDE, Pairs, verify_in_buckets
from coverlake.operators.components import find_component_roots

BITS = 64

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
_PROBE_COST = 32
_HISTOGRAM_BITS = 16


@dataclass(frozen=True)
class Partition:
    """A subset of the fingerprint bits, whose values are counted in a fixed-size histogram."""

    bits: tuple[int, ...]

    @property
    def cell_flips(self) -> list[int]:
        """The XOR mask each bit applies to the histogram cell index. Wide partitions wrap around."""
        return [1 << position % _HISTOGRAM_BITS for position in range(len(self.bits))]

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the histogram cell index of each fingerprint."""
        bit_terms = (
            (fingerprints >> bit & 1) * mask
            for bit, mask in zip(self.bits, self.cell_flips)
        )
        return np.bitwise_xor.reduce(list(bit_terms)).view(np.int64)

    def changes(self, distance: int) -> np.ndarray:
        """Return all masks with exactly ``distance`` of this partition's bits set."""
        masks = (
            sum(1 << bit for bit in subset)
            for subset in combinations(self.bits, distance)
        )
        return np.fromiter(masks, np.uint64)

    def costs(self, histogram: np.ndarray, distance: int) -> np.ndarray:
        """Estimate probe and candidate cost, indexed by threshold (-1 to ``distance``) and cell."""
        width = len(self.bits)
        cells = np.arange(len(histogram))
        # Assume a folded cell's count, up to an outlier cutoff, is uniform over the values in it.
        background = np.minimum(
            histogram, histogram.mean() + 4 * np.sqrt(histogram.mean())
        )
        exact_matches = (
            histogram - background + background / 2 ** max(width - _HISTOGRAM_BITS, 0)
        )
        cost_by_distance = np.zeros((distance + 1, len(histogram)))
        cost_by_distance[0] = exact_matches
        for mask in self.cell_flips:
            cost_by_distance[1:] += cost_by_distance[:-1, cells ^ mask]
        cost_by_distance += [
            [_PROBE_COST * math.comb(width, d)] for d in range(distance + 1)
        ]
        return np.cumsum(
            [np.zeros(len(histogram)), *cost_by_distance], axis=0, dtype=np.float32
        )


def link_fingerprints(
    nodes: DataFrame, distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``distance``.

    ``nodes`` is a materialized table of distinct fingerprints in the ``node`` column. Fixed-size
    statistics are computed over all rows; they affect the search plan but never the result.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}.")
    num_nodes = nodes.count()
    cooccurrences = _aggregate_counts(
        nodes, _count_bit_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS)
    partitions = group_bits(
        cooccurrences / max(num_nodes, 1), choose_partition_count(num_nodes, distance)
    )
    size = len(partitions) << _HISTOGRAM_BITS
    histograms = np.split(
        _aggregate_counts(nodes, partial(_compute_histograms, partitions), size),
        len(partitions),
    )
    costs = [
        partition.costs(histogram, distance)
        for partition, histogram in zip(partitions, histograms)
    ]
    entries = nodes.mapInArrow(partial(_entries, partitions, costs), ENTRY_SCHEMA)
    return verify_in_buckets(
        entries, partial(_verify, distance), "a bigint, b bigint", tile_side
    )


def choose_partition_count(fingerprints: int, distance: int) -> int:
    """Return the largest partition count with near-minimal cost, assuming uniform bits.

    More partitions allow more threshold allocations. When a probe hits a non-empty bucket, both
    the probe and the bucket's entries are shuffled again.
    """

    def estimate_cost(partitions: int) -> float:
        width = BITS // partitions
        budgets = map(len, np.array_split(range(distance + 1), partitions))
        num_probes = sum(
            math.comb(width, d) for budget in budgets for d in range(budget)
        )
        mean_bucket_size = fingerprints / 2**width
        hit_rate = 1 - math.exp(-mean_bucket_size)
        return num_probes * (_PROBE_COST * (1 + 2 * hit_rate) + mean_bucket_size)

    costs = {
        partitions: estimate_cost(partitions)
        for partitions in range(1, min(distance + 3, BITS))
    }
    return max(count for count in costs if costs[count] <= 1.25 * min(costs.values()))


def group_bits(cooccurrence_rates: np.ndarray, partitions: int) -> list[Partition]:
    """Partition the bits evenly, given the fraction of fingerprints with each pair of bits set.

    Each partition is seeded with the bit most correlated with the unassigned bits, then greedily
    extended with the bit most correlated with its members.
    """
    bit_means = np.diag(cooccurrence_rates)
    stddev = np.sqrt(bit_means * (1 - bit_means))
    # Treat constant bits as fully correlated, since they are as predictable as duplicated bits.
    correlation = np.ones_like(cooccurrence_rates)
    scale = np.outer(stddev, stddev)
    np.divide(
        np.abs(cooccurrence_rates - np.outer(bit_means, bit_means)),
        scale,
        out=correlation,
        where=scale > 0,
    )
    correlation[np.not_equal.outer(stddev > 0, stddev > 0)] = 0

    unassigned, groups = list(range(BITS)), []
    for slots in np.array_split(range(BITS), partitions):
        members = []
        for _ in slots:
            members.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(Partition(tuple(sorted(members))))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    ``costs`` is indexed by partition, threshold + 1 and fingerprint. Each fingerprint's chosen
    indices on the threshold axis must sum to that axis's highest index.
    """
    _, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(num_fingerprints, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["node"].to_numpy().view(np.uint64)


def _aggregate_counts(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum count arrays over all fingerprints, first within each task and then across tasks."""

    def count_batches(batches: Batches) -> Batches:
        counts = sum(
            map(count_fn, map(_get_fingerprints, batches)), np.zeros(size, np.int64)
        )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    partial_counts = nodes.mapInArrow(count_batches, "cell bigint, n bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["n"].to_numpy(), size).astype(
        float
    )


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = (fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _compute_histograms(
    partitions: list[Partition], fingerprints: np.ndarray
) -> np.ndarray:
    size = 1 << _HISTOGRAM_BITS
    return np.concatenate(
        [np.bincount(p.cells(fingerprints), minlength=size) for p in partitions]
    )


def _entries(
    partitions: list[Partition], costs: list[np.ndarray], batches: Batches
) -> Batches:
    for fingerprints in map(_get_fingerprints, batches):
        batch_costs = [
            cost[:, partition.cells(fingerprints)]
            for partition, cost in zip(partitions, costs)
        ]
        for partition, thresholds in zip(
            partitions, allocate_thresholds(np.array(batch_costs))
        ):
            partition_mask = partition.changes(len(partition.bits))
            for distance in range(thresholds.max(initial=0) + 1):
                is_probe = thresholds >= distance
                should_emit = is_probe | (distance == 0)
                nodes = fingerprints[should_emit]
                flip_masks = partition.changes(distance)
                buckets = (
                    (nodes & partition_mask)[:, None] ^ flip_masks
                ) + partition_mask * GOLDEN
                yield pa.record_batch(
                    {
                        "bucket": buckets.ravel().view(np.int64),
                        "node": nodes.repeat(len(flip_masks)).view(np.int64),
                        "is_stored": np.full(buckets.size, distance == 0),
                        "is_probe": is_probe[should_emit].repeat(len(flip_masks)),
                    }
                )


def _verify(distance: int, rows: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
    """Find the pairs within ``distance`` and emit only enough edges to connect their components."""
    fingerprints, inverse_indices = np.unique(
        _get_fingerprints(rows), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for probe_rows, stored_rows in pairs:
        a = inverse_indices[probe_rows]
        b = inverse_indices[stored_rows]
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= distance
        roots = find_component_roots(
            roots[a[is_match]], roots[b[is_match]], len(roots)
        )[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    nodes = fingerprints.view(np.int64)
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
