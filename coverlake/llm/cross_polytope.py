"""Cross-polytope locality-sensitive hashing (LSH) for cosine similarity.

See Andoni et al., "Practical and optimal LSH for angular distance" (2015). Each vector is
pseudo-randomly rotated with three rounds of random sign flips and a fast Hadamard transform, then
hashed to the nearest signed axis. Each table combines several such hashes into a bucket key.
Multi-probe lookup also checks the next closest buckets, so few tables are needed.
"""

import math
from dataclasses import dataclass

import numpy as np

from coverlake.llm.arrays import GOLDEN

_ROUNDS = 3
# Vectors are padded because lower dimensions have too few rotations to approximate a random one.
_MIN_WIDTH = 32
_BUCKETS_PER_VECTOR = 2
_TRIAL_PAIRS = 4096


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column. Its length must be a power of two."""
    result = columns / math.sqrt(len(columns))
    half = len(columns) // 2
    while half:
        pairs = result.reshape(len(columns) // (2 * half), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        result = pairs.reshape(columns.shape)
        half = half // 2
    return result


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters: random ``signs`` by table, hash, round and dimension, and the probe count."""

    signs: np.ndarray
    probes: int

    @classmethod
    def design(
        cls,
        dimensions: int,
        n_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "HashFamily":
        """Build a family with enough hashes to separate ``n_vectors`` and tables to meet ``recall``.

        A pair's per-table collision probability depends only on its cosine similarity, and is
        estimated from random pairs at the threshold. More similar pairs have higher recall.
        """
        rng = np.random.default_rng(seed)
        width = max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)
        n_hashes = max(
            math.ceil(math.log(_BUCKETS_PER_VECTOR * n_vectors, 2 * width)), 1
        )

        def sample_family(n_tables: int) -> "HashFamily":
            return cls(
                rng.choice([-1.0, 1.0], (n_tables, n_hashes, _ROUNDS, width)), probes
            )

        first, orthogonal = rng.normal(size=(2, _TRIAL_PAIRS, width))
        first = unit(first)
        orthogonal = unit(
            orthogonal - first * np.sum(first * orthogonal, axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        trial = sample_family(1)
        n_collisions = (
            (trial.buckets(first) == trial.buckets(second)[..., :1]).any(axis=2).sum()
        )
        miss_rate = 1 - (n_collisions + 1) / (_TRIAL_PAIRS + 2)
        return sample_family(math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the probe sequence per vector and table: its own bucket, then the next closest."""
        padded = np.zeros((self.signs.shape[-1], len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.stack(
            [self._probed(padded, table) for table in range(len(self.signs))], axis=1
        )

    def _probed(self, columns: np.ndarray, table: int) -> np.ndarray:
        n_vectors = columns.shape[1]
        buckets, losses = np.full((n_vectors, 1), table + 1, np.uint64), np.zeros(
            (n_vectors, 1)
        )
        for rounds in self.signs[table].astype(np.float32):
            rotated = columns
            for signs in rounds:
                rotated = hadamard_transform(rotated * signs[:, None])
            magnitudes = np.abs(rotated.T, order="C")
            axes = np.argsort(-magnitudes, axis=1)[:, : self.probes]
            projections = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = (2 * axes + (projections < 0)).astype(np.uint64)
            squared_gaps = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2

            # Beam search: extend each bucket with each vertex and keep those with the lowest loss.
            shape = n_vectors, buckets.shape[1] * axes.shape[1]
            buckets = (buckets[:, :, None] * GOLDEN + vertices[:, None]).reshape(shape)
            losses = (losses[:, :, None] + squared_gaps[:, None]).reshape(shape)
            best = np.argsort(losses, axis=1, kind="stable")[:, : self.probes]
            buckets, losses = (
                np.take_along_axis(a, best, axis=1) for a in (buckets, losses)
            )
        return buckets.view(np.int64)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
