"""Vector arithmetic on bounded batches and samples that fit in a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_LLOYD_ITERATIONS = 12
_ROWS_PER_BATCH = 1024


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Stack non-null vectors into a matrix, zero-padding them to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def as_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows into batches small enough for vectorized pairwise comparison."""
    return np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between `points` and `others`."""
    norm_sums = squared_norms(points)[:, None] + squared_norms(others)
    return np.maximum(norm_sums - 2 * points @ others.T, 0)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return np.hstack(
        [
            squared_distances(batch, centres).argmin(axis=1)
            for batch in split_into_batches(points)
        ]
    )


def fit_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to `max_centres` centres with k-means++, so near-duplicate points share one centre."""
    rng = np.random.default_rng(0)
    seeds = [points[0]]
    min_sq_distances = squared_norms(points - points[0])
    while len(seeds) < max_centres and min_sq_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(points - seeds[-1])
        )
    centres = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        labels = nearest_centres(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, feature, len(centres)) for feature in points.T]
        )
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres
