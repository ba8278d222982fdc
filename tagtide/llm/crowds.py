"""Dense clusters of near-duplicate vectors whose members match without pairwise comparison.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle
of a centroid match each other, and any vector matching one of them must also be near the centroid.
"""

from dataclasses import dataclass
from math import acos, ceil, pi

import numpy as np
import pyarrow as pa

from tagtide.llm.multi_index import normalize_vectors
from tagtide.operators.matrices import as_list_array, as_matrix, split_into_batches

CLUSTER_ASSIGNMENT_SCHEMA = "crowd bigint, nearby array<bigint>"

_SAMPLE_ROWS = 4096
_MIN_CLUSTER_SAMPLES = 8
# Tolerance in radians, well above the angular error caused by cosine rounding.
_MARGIN = 1e-6


@dataclass(frozen=True)
class Crowds:
    """Clusters with unit-length `centres` and `radii` below half the match threshold `angle`.

    Cluster ids are negative (-1, -2, ...) so they do not collide with the cell ids of an index.
    """

    centres: np.ndarray
    radii: np.ndarray
    angle: float

    @classmethod
    def find(
        cls, sample: np.ndarray, min_cosine: float, min_fraction: float
    ) -> "Crowds":
        """Find clusters containing at least `min_fraction` of a random sample and at least 8 rows.

        At most 4,096 rows are used, which limits the result to 512 clusters.
        """
        unit_vectors = normalize_vectors(sample[:_SAMPLE_ROWS])
        max_angle = acos(np.clip(min_cosine, -1, 1))
        min_size = max(_MIN_CLUSTER_SAMPLES, ceil(min_fraction * len(unit_vectors)))
        max_radius = max_angle / 2 - _MARGIN
        adjacency = np.vstack(
            [
                batch @ unit_vectors.T >= min_cosine
                for batch in split_into_batches(unit_vectors)
            ]
        )
        unvisited = np.ones(len(unit_vectors), bool)
        centroids = []
        radii = []
        for seed in np.flatnonzero(adjacency.sum(axis=1) >= min_size):
            neighbors = unit_vectors[adjacency[seed] & unvisited]
            if (
                len(neighbors) < min_size
                or not (vector_sum := neighbors.sum(axis=0, keepdims=True)).any()
            ):
                continue
            unvisited &= ~adjacency[seed]
            centroid = normalize_vectors(vector_sum)
            angles = _angular_distances(neighbors, centroid)
            if len(member_angles := angles[angles <= max_radius]) >= min_size:
                centroids.append(centroid)
                # Pad the radius beyond the farthest sampled member to cover unsampled rows.
                radii.append(min(max_radius, 2 * member_angles.max() + _MARGIN))
        return cls(
            np.reshape(centroids, (-1, unit_vectors.shape[1])),
            np.array(radii),
            max_angle,
        )

    def place(self, vectors: pa.Array | pa.ChunkedArray) -> pa.StructArray:
        """Return each vector's cluster id (`crowd`, or null) and the `nearby` clusters to probe.

        For any pair of clusters, only members of the earlier one probe the other.
        """
        angles = _angular_distances(
            normalize_vectors(as_matrix(vectors, self.centres.shape[1])), self.centres
        )
        within_radius = angles <= self.radii
        is_member = within_radius.any(axis=1)
        cluster_indices = np.where(
            is_member, (within_radius.cumsum(axis=1) == 0).sum(axis=1), -1
        )
        nearby = angles <= np.minimum(self.angle + self.radii + _MARGIN, pi)
        nearby &= np.arange(len(self.radii)) > cluster_indices[:, None]
        return pa.StructArray.from_arrays(
            [
                pa.array(-1 - cluster_indices, mask=~is_member),
                as_list_array(nearby.sum(axis=1), -1 - np.nonzero(nearby)[1]),
            ],
            ["crowd", "nearby"],
        )


def _angular_distances(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit_vectors @ centroids.T, -1, 1))
