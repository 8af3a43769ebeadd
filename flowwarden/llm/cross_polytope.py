"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., NeurIPS 2015).

Each hash applies a pseudorandom rotation to a vector and returns the nearest signed axis. Vectors separated
by a small angle tend to hash to the same axis, or else to one of each other's next-nearest axes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flowwarden.functions.hashing import DEFAULT_SEED
from flowwarden.llm.batches import mix64

_ROTATION_STEPS = 3


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables keyed by ``n_hashes`` signed axes. A query probes ``n_probes`` buckets per table."""

    dimension: int
    n_tables: int = 8
    n_hashes: int = 1
    n_probes: int = 1
    seed: int = DEFAULT_SEED

    @property
    def n_axes(self) -> int:
        """Number of signed axes after padding the dimension to a power of two."""
        return 2 << (self.dimension - 1).bit_length()

    @property
    def n_buckets(self) -> int:
        """Number of buckets per table."""
        return self.n_axes**self.n_hashes

    def buckets(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ``k`` nearest bucket ids, indexed by ``[vector, table, rank]``. Ids are unique across tables."""
        columns = np.zeros((self.n_axes // 2, len(vectors)), np.float32)
        columns[: self.dimension] = vectors.T
        bucket_ids = [
            self._nearest(columns, table, k) + table * self.n_buckets
            for table in range(self.n_tables)
        ]
        return np.stack(bucket_ids, axis=1)

    def rotate(self, columns: np.ndarray, table: int, level: int) -> np.ndarray:
        """Rotate column vectors with three rounds of pseudorandom sign flips and Hadamard transforms."""
        for step in range(_ROTATION_STEPS):
            step_seed = mix64(
                np.array([hash((self.seed, table, level, step)) % 2**64], np.uint64)
            )
            is_flipped = mix64(step_seed + np.arange(len(columns), dtype=np.uint64)) & 1
            columns = hadamard_transform(
                columns * np.where(is_flipped, -1, 1).astype(columns.dtype)[:, None]
            )
        return columns

    def _nearest(self, columns: np.ndarray, table: int, k: int) -> np.ndarray:
        buckets = np.zeros((columns.shape[1], 1), np.int64)
        scores = np.zeros(buckets.shape, np.float32)
        for level in range(self.n_hashes):
            rotated = self.rotate(columns, table, level).T
            projections = np.hstack([rotated, -rotated])
            axes = _top_k_indices(projections, k)
            # Prune candidates: the i-th bucket prefix with the j-th axis is dominated by i * j - 1 other pairs.
            ranks = np.outer(
                np.arange(1, buckets.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
            )
            prefix_indices, axis_indices = np.nonzero(ranks <= k)
            scores = (
                scores[:, prefix_indices]
                + np.take_along_axis(projections, axes, 1)[:, axis_indices]
            )
            top_k = _top_k_indices(scores, k)
            buckets = np.take_along_axis(
                buckets[:, prefix_indices] * self.n_axes + axes[:, axis_indices],
                top_k,
                1,
            )
            scores = np.take_along_axis(scores, top_k, 1)
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(d log d) additions."""
    dimension, n_vectors = columns.shape
    result, stride = columns * dimension**-0.5, 1
    while stride < dimension:
        pairs = result.reshape(dimension // (2 * stride), 2, stride * n_vectors)
        result = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return result.reshape(dimension, n_vectors)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` values, largest first, breaking ties by lowest index."""
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
