"""Union-find for computing connected components of bounded-size subgraphs in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagtide.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add the edges from `left` to `right` to a union-find forest and return the updated roots.

    Vertices are indices into `roots`, which holds their current roots. Each component's root is
    its smallest vertex.
    """
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def merge_components_locally(edges: DataFrame) -> DataFrame:
    """Map each `vertex` of a small `(src, dst)` edge list to its component's root (`into`)."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            endpoints = [
                batch[column] for column in ("src", "dst") for batch in batches
            ]
            encoded = pa.concat_arrays(endpoints).dictionary_encode()
            vertices = encoded.dictionary
            roots = union_edges(
                np.arange(len(vertices)), *encoded.indices.to_numpy().reshape(2, -1)
            )
            yield pa.record_batch({"vertex": vertices, "into": vertices.take(roots)})

    vertex_type = edges.schema["src"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        find_components, f"vertex {vertex_type}, `into` {vertex_type}"
    )
