"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for angular distance.

Each vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms,
then hashed to its nearest signed axis. See Andoni et al., "Practical and Optimal LSH for Angular
Distance" (NeurIPS 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from newsvane.llm.words import extend_hash

# The number of axes per hash is fixed so that recall does not depend on the vector dimension.
AXES = 64


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column of power-of-two length."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        upper = columns[:half]
        lower = columns[half:]
        columns = np.empty_like(columns)
        np.add(upper, lower, out=columns[0::2])
        np.subtract(upper, lower, out=columns[1::2])
    return columns


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``n_tables`` tables, each using ``n_hashes`` hashes and ``n_probes`` probes."""

    n_hashes: int = 3
    n_tables: int = 10
    n_probes: int = 6
    seed: int = 0

    @classmethod
    def for_size(cls, n_vectors: int) -> CrossPolytopeLSH:
        """Choose hash and table counts for rare random collisions and 99% recall at cosine 0.95."""
        n_hashes = max(cls.n_hashes, math.ceil(math.log(16 * n_vectors + 1, 2 * AXES)))
        return cls(n_hashes, math.ceil(cls.n_tables * 1.6 ** (n_hashes - cls.n_hashes)))

    def _nearest_axes(
        self, columns: np.ndarray, signs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Rotate each vector; return its nearest signed axes and their squared gaps to the best."""
        for flips in signs:
            columns = hadamard_transform(columns * flips[:, None])
        rotated = np.ascontiguousarray(columns[:AXES].T)
        axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.n_probes]
        values = np.take_along_axis(rotated, axes, axis=1)
        return 2 * axes + (values < 0), (np.abs(values[:, :1]) - np.abs(values)) ** 2

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe. Probe 0 is the primary bucket.

        Vectors of different dimensions hash to different buckets.
        """
        n_vectors, dimension = vectors.shape
        columns = np.zeros(
            (max(AXES, 1 << (dimension - 1).bit_length()), n_vectors), np.float32
        )
        columns[:dimension] = vectors.T
        shape = (self.n_tables, self.n_hashes, 3, len(columns))
        all_signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        tables = []
        for table_id, rotations in enumerate(all_signs):
            buckets, costs = np.full(
                (n_vectors, 1), dimension << 32 | table_id
            ), np.zeros((n_vectors, 1))
            for signs in rotations:
                axes, axis_costs = self._nearest_axes(columns, signs)
                buckets = extend_hash(buckets[:, :, None], axes[:, None]).reshape(
                    n_vectors, -1
                )
                costs = (costs[:, :, None] + axis_costs[:, None]).reshape(n_vectors, -1)
                top_probes = np.argsort(costs, axis=1, kind="stable")[
                    :, : self.n_probes
                ]
                buckets, costs = (
                    np.take_along_axis(a, top_probes, axis=1) for a in (buckets, costs)
                )
            tables.append(buckets)
        return np.stack(tables, axis=1)
