"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated by three passes of
random sign flips and a fast Hadamard transform. Each table hashes a vector at two levels: to a cell, which determines
the task it is shuffled to, and to buckets within that cell. A vector is assigned to its nearest bucket and also probes
the next nearest ones (multi-probe LSH), which needs no extra shuffle.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Vectors are zero-padded to at least this dimension. Below it, there are too few Hadamard rotations to appear random.
MIN_WIDTH = 64

_ROTATION_PASSES = 3
_NUM_TRIAL_PAIRS = 2000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalised Walsh-Hadamard transform to each column. The column length must be a power of two."""
    dim, num_vectors = columns.shape
    source = columns.copy()
    target = np.empty((dim, num_vectors), columns.dtype)
    for level in range(dim.bit_length() - 1):
        shape = (dim >> (level + 1), 2, num_vectors << level)
        halves = source.reshape(shape)
        result = target.reshape(shape)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        source, target = target, source
    return source


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit L2 norm in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class CrossPolytopeHash(NamedTuple):
    """A family of hash tables with 2^`cell_bits` cells each. Hashes are deterministic across batches and machines."""

    cell_bits: int
    probes: int
    seed: int

    def _rotated(
        self, unit_vectors: np.ndarray, table: int, hash_index: int
    ) -> np.ndarray:
        padded_dim = max(MIN_WIDTH, 1 << (unit_vectors.shape[1] - 1).bit_length())
        columns = np.zeros((padded_dim, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        random_values = np.random.default_rng([self.seed, table, hash_index]).random(
            (_ROTATION_PASSES, padded_dim, 1)
        )
        for signs in np.where(random_values < 0.5, np.float32(-1), np.float32(1)):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Compute each vector's cell id by concatenating hashes. The last hash uses only as many axes as needed."""
        cells = np.zeros(len(unit_vectors), np.int64)
        remaining_bits = self.cell_bits
        hash_index = 1
        while remaining_bits > 0:
            rotated = self._rotated(unit_vectors, table, hash_index)[
                :, : 1 << (remaining_bits - 1)
            ]
            hash_bits = rotated.shape[1].bit_length()
            cells = (
                cells << hash_bits
                | _encode_signed_axes(
                    rotated, np.abs(rotated).argmax(axis=1, keepdims=True)
                )[:, 0]
            )
            remaining_bits = remaining_bits - hash_bits
            hash_index = hash_index + 1
        return cells

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets that each vector probes, starting with its own."""
        rotated = self._rotated(unit_vectors, table, 0)
        return _encode_signed_axes(
            rotated,
            np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes],
        )

    def meetings(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return a mask of the table's candidate pairs: vectors in one cell where either probes the other's bucket."""
        cells = self.cells(unit_vectors, table)
        buckets = self.buckets(unit_vectors, table)
        probe_mask = np.zeros((len(unit_vectors), buckets.max(initial=0) + 1), bool)
        np.put_along_axis(probe_mask, buckets, True, axis=1)
        probe_hits = probe_mask[:, buckets[:, 0]]
        return (probe_hits | probe_hits.T) & (cells[:, None] == cells)

    def tables_needed(self, cosine: float, recall: float, dim: int) -> int:
        """Estimate by simulation how many tables find a pair with similarity `cosine` with probability `recall`."""
        left, noise = np.random.default_rng(self.seed).standard_normal(
            (2, _NUM_TRIAL_PAIRS, max(dim, 2))
        )
        left = l2_normalise(left)
        orthogonal = l2_normalise(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_buckets = self.buckets(left, 0)
        right_buckets = self.buckets(right, 0)
        probe_hits = (left_buckets == right_buckets[:, :1]).any(axis=1) | (
            right_buckets == left_buckets[:, :1]
        ).any(axis=1)
        num_collisions = np.count_nonzero(
            probe_hits & (self.cells(left, 0) == self.cells(right, 0))
        )
        return math.ceil(
            math.log1p(-recall)
            / math.log1p(-max(num_collisions, 1) / (_NUM_TRIAL_PAIRS + 1))
        )


def _encode_signed_axes(rotated: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return 2 * axes + (np.take_along_axis(rotated, axes, axis=1) < 0)
