"""An inverted multi-index over unit vectors (Babenko and Lempitsky, "The Inverted Multi-Index").

Each half of a vector has its own codebook. A pair of codewords defines a cell, so two small
codebooks form a fine grid. A vector's squared distance to a cell is the sum over its two halves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np

from tagtide.operators.matrices import (
    fit_centres,
    split_into_batches,
    squared_distances,
    squared_norms,
)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) to prevent overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero rows to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.sqrt(squared_norms(vectors))[:, None]


@dataclass(frozen=True)
class MultiIndex:
    """An index with two codebooks. Codewords `i` and `j` map to cell `i * len(back) + j`."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> "MultiIndex":
        """Train the codebooks by running k-means on each half of the normalized sample vectors."""
        subvectors = np.array_split(normalize_vectors(sample), 2, axis=1)
        return cls(*(fit_centres(half, n_codewords) for half in subvectors))

    @property
    def width(self) -> int:
        """The vector dimensionality."""
        return self.front.shape[1] + self.back.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of cells in the grid."""
        return len(self.front) * len(self.back)

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell ID per vector at each step, covering all cells from nearest to farthest.

        This is a vectorized multi-sequence algorithm. Both codebooks are searched in order of
        distance, and the frontier tracks each front codeword's nearest unvisited cell.
        """
        subvectors = np.array_split(normalize_vectors(vectors), 2, axis=1)
        front_dists, back_dists = map(
            squared_distances, subvectors, (self.front, self.back)
        )
        back_order = np.argsort(back_dists, axis=1, kind="stable")
        back_dists = np.pad(
            np.sort(back_dists, axis=1), [(0, 0), (0, 1)], constant_values=np.inf
        )
        frontier = front_dists + back_dists[:, :1]
        n_visited = np.zeros(front_dists.shape, np.int64)
        rows = np.arange(len(vectors))
        for _ in range(self.cell_count):
            codeword = frontier.argmin(axis=1)
            back_rank = n_visited[rows, codeword]
            yield codeword * len(self.back) + back_order[rows, back_rank]
            n_visited[rows, codeword] = back_rank + 1
            frontier[rows, codeword] = (
                front_dists[rows, codeword] + back_dists[rows, back_rank + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the `n_cells` nearest cells for each vector, starting with its assigned cell."""
        traversals = (
            islice(self.traverse(batch), n_cells)
            for batch in split_into_batches(vectors)
        )
        return np.vstack([np.column_stack(list(traversal)) for traversal in traversals])

    def probes_for(
        self, sample: np.ndarray, cosine: float, target_recall: float
    ) -> int:
        """Estimate the number of cells to probe to reach `target_recall` on worst-case pairs.

        Each sample vector is paired with a copy rotated in a random direction to a similarity of
        exactly `cosine`. A pair is retrieved when either vector probes the other's cell.
        """
        unit_vectors = normalize_vectors(sample)
        # A seed derived from the sample is deterministic and avoids regenerating its own vectors.
        noise = np.random.default_rng(crc32(unit_vectors.tobytes())).normal(
            size=unit_vectors.shape
        )
        orthogonal = normalize_vectors(
            noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
        )
        pairs = np.vstack(
            [unit_vectors, cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal]
        )
        target_cells = np.roll(self.nearest_cells(pairs, 1)[:, 0], len(unit_vectors))
        retrieved = np.zeros(len(unit_vectors), bool)
        for n_probes, cells in enumerate(self.traverse(pairs), 1):
            retrieved |= (cells == target_cells).reshape(2, -1).any(axis=0)
            if retrieved.mean() >= target_recall:
                return n_probes
        return self.cell_count
