"""Multiprobe cross-polytope LSH (Andoni et al., 2015). This code runs on the executors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from leadmill.llm.words import splitmix64

_ROTATION_PASSES = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    size = len(columns)
    result = columns.copy()
    stride = 1
    while stride < size:
        pairs = result.reshape(size // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result / math.sqrt(size)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables that each partition the unit sphere into about ``cells`` cells.

    A vector is pseudo-rotated by three passes of sign flips and Hadamard transforms and assigned to its
    nearest signed axis. A cell ID combines the results of several such rotations, the last over fewer axes.
    """

    dimensions: int
    cells: int
    tables: int
    seed: int = 0

    @property
    def _padded(self) -> int:
        return 1 << (self.dimensions - 1).bit_length()

    @property
    def _axes(self) -> list[int]:
        """The number of axes used by each rotation."""
        axis_counts, remaining = [], self.cells
        while remaining > 1 or not axis_counts:
            axis_counts.append(min(self._padded, math.ceil(remaining / 2)))
            remaining = math.ceil(remaining / (2 * axis_counts[-1]))
        return axis_counts

    @property
    def cells_per_table(self) -> int:
        return math.prod(2 * n_axes for n_axes in self._axes)

    def rotate(self, vectors: np.ndarray, rotation_idx: int) -> np.ndarray:
        n_signs = _ROTATION_PASSES * self._padded
        hashes = splitmix64(
            np.arange(rotation_idx * n_signs, (rotation_idx + 1) * n_signs)
            + (self.seed << 32)
        )
        columns = np.zeros((self._padded, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        for signs in (
            np.where(hashes & np.uint64(1), 1, -1)
            .astype(np.float32)
            .reshape(_ROTATION_PASSES, -1, 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def probe(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the cell IDs to probe for each vector, best first, with shape (vectors, tables, probes).

        The first probe is the vector's own cell. Cell IDs are unique across tables.
        """
        return np.stack(
            [
                self._probe_table(vectors, table, n_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _probe_table(
        self, vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        cells = np.full((len(vectors), 1), table)
        scores = np.zeros((len(vectors), 1), np.float32)
        for level, n_axes in enumerate(self._axes):
            rotated = self.rotate(vectors, table * len(self._axes) + level)[:, :n_axes]
            axis_scores = np.hstack([rotated, -rotated])
            top_axes = _top_k_indices(axis_scores, n_probes)
            # Prune by rank: pairing the i-th best partial cell with the j-th best axis ranks below i * j - 1 pairs.
            ranks = np.outer(
                np.arange(cells.shape[1]) + 1, np.arange(top_axes.shape[1]) + 1
            )
            cell_idx, axis_idx = np.nonzero(ranks <= n_probes)
            cells = cells[:, cell_idx] * (2 * n_axes) + top_axes[:, axis_idx]
            scores = (
                scores[:, cell_idx]
                + np.take_along_axis(axis_scores, top_axes, axis=1)[:, axis_idx]
            )
            best = _top_k_indices(scores, n_probes)
            cells = np.take_along_axis(cells, best, axis=1)
            scores = np.take_along_axis(scores, best, axis=1)
        return cells


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=1)[:, None]
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
