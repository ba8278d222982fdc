"""Exact top-k inner product search, using a pivot table to prune candidates.

Every vector's distances to a few pivots are precomputed. By the triangle inequality, the largest
difference between two vectors' distances to a pivot is a lower bound on their own distance (Micó
et al., LAESA), which with their norms gives an upper bound on their inner product. Candidates are
scored in descending order of that bound, until it falls below the k-th best score.

Rows are searched in rounds of increasing size. Each query's current k-th best score is its minimum
score for the next round, so tiles can stop early and return only potential top-k results.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.vectors import TILE_ROWS, finite_or_null, deduplicate_by_vec_id
from tagtide.operators.matrices import (
    as_list_array,
    as_matrix,
    squared_distances,
    squared_norms,
)
from tagtide.operators.tiles import collect_sample, compare_in_tiles
from tagtide.sources.tables import create_empty_df
from tagtide.workspace import scratch_tables, write_scratch_table

# Relative error allowed in the bounds, because distances are stored as 32-bit floats.
_ROUNDING_TOLERANCE = 2.0**-20

_NO_SCORE_THRESHOLD = -(2**62)
_ROUND_GROWTH_FACTOR = 16
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = 64) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    return F.transform(
        finite_or_null(vector), lambda x: F.floor(x.cast("double") * scale)
    )


@dataclass(frozen=True)
class PivotTable:
    """Vectors with their ids and squared norms, and one row of `distances` for each pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    distances: np.ndarray

    def score_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each inner product with `query`, given its pivot `distances`."""
        diffs = self.distances - distances[:, None]
        norm_sums = self.norms + float(query @ query)
        tolerance = _ROUNDING_TOLERANCE * (
            float(distances.max()) + np.sqrt(norm_sums.max())
        )
        min_distances = np.maximum(np.abs(diffs, out=diffs).max(axis=0) - tolerance, 0)
        return (
            norm_sums * (1 + _ROUNDING_TOLERANCE) - min_distances * min_distances
        ) / 2

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        floor: int = _NO_SCORE_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Find the top `k` vectors that score at least `floor`, excluding `query_id`.

        Returns their ids, their scores and the number of candidates scored.
        """
        bounds = self.score_bounds(query, distances)
        pending = np.flatnonzero((bounds >= floor) & (self.ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]
        top_indices = pending[:0]
        scores = query[:0]
        num_scored = 0
        while len(pending):
            # Growing the batch size geometrically keeps the number of iterations logarithmic.
            batch = pending[: k + 2 * num_scored]
            pending = pending[k + 2 * num_scored :]
            num_scored += len(batch)
            top_indices = np.concatenate([top_indices, batch])
            scores = np.concatenate([scores, self.vectors.take(batch, axis=0) @ query])
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            top_indices = top_indices[scores >= floor]
            scores = scores[scores >= floor]
            pending = pending[bounds[pending] >= floor]
        order = np.lexsort((self.ids[top_indices], -scores))[:k]
        return self.ids[top_indices[order]], scores[order].astype(np.int64), num_scored


def choose_pivots(sample: np.ndarray, pivot_count: int) -> np.ndarray:
    """Select up to `pivot_count` pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_sq_distances = squared_norms(sample)
    while len(pivots) < pivot_count and min_sq_distances.any():
        pivots.append(sample[min_sq_distances.argmax()])
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(sample - pivots[-1])
        )
    return np.array(pivots)


def top_inner_products(
    df: DataFrame,
    vector: Column,
    query_ids: DataFrame,
    k: int = 20,
    pivot_count: int = 32,
    sample_rows: int = 4096,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For each `vec_id` in `query_ids`, find the `k` other rows with the highest inner product.

    `vector` is an array of integers. Returns `query_id`, `rank` (1-based), `vec_id` and `score`.
    Ties go to the smaller `vec_id`, and with fewer than `k` other rows all are returned. Rows are
    excluded if their id, their vector or a component is null, or if their squared norm is at least
    2**62, because scores might overflow. Rows are deduplicated by id, keeping the greatest vector,
    and short vectors are zero-padded. Other columns are ignored.

    Pivots are chosen from `sample_rows` rows, which affects only performance. Queries and rows are
    compared in tiles, so neither has to fit on one machine. The bounds prune most candidates if the
    vectors have low intrinsic dimensionality, and very few if they are uniformly distributed.
    Bounds cannot distinguish identical vectors, so duplicates that can never reach the top `k` are
    dropped first.
    """
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = deduplicate_by_vec_id(
        df, F.when(squared_norm < 2.0**62, vector)
    ).dropna()
    with scratch_tables(df.sparkSession) as materialize:
        valid_df = materialize(valid_df)
        count, dim = valid_df.select(
            F.count("*"), F.zeroifnull(F.max(F.size("vector")))
        ).first()
        sample = as_matrix(collect_sample(valid_df, sample_rows, count)["vector"], dim)
        pivots = choose_pivots(sample, pivot_count)

        @F.arrow_udf("array<float>")
        def compute_pivot_distances(vectors: pa.Array) -> pa.Array:
            distances = np.sqrt(squared_distances(as_matrix(vectors, dim), pivots))
            return as_list_array(
                np.full(len(vectors), len(pivots)), distances.astype("f4").ravel()
            )

        indexed = materialize(
            valid_df.withColumn("distances", compute_pivot_distances("vector"))
        )
        queries = materialize(
            indexed.join(query_ids.select("vec_id"), "vec_id", "left_semi")
        )
        num_blocks = df.sparkSession.sparkContext.defaultParallelism
        block = F.pmod(F.hash("vec_id"), F.lit(num_blocks))
        candidates = materialize(limit_duplicate_vectors(indexed, k)).withColumn(
            "block", block
        )
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

        def update_top_k(top_k: DataFrame, round_filter: Column) -> DataFrame:
            thresholds = top_k.filter(F.col("rank") == k).select("query_id", "score")
            round_queries = queries.join(
                thresholds.toDF("vec_id", "floor"), "vec_id", "left"
            )
            round_scores = compare_in_tiles(
                candidates.filter(round_filter),
                round_queries.withColumn("block", all_blocks),
                "vec_id",
                lambda tile, tile_queries: _search_tile(
                    tile, tile_queries, k, *pivots.shape
                ),
                _SCORES_SCHEMA,
                tile_rows,
            )
            return _top_k_per_query(round_scores.unionByName(top_k.drop("rank")), k)

        *earlier_filters, last_filter = _build_round_filters(count, tile_rows)
        top_k = _top_k_per_query(create_empty_df(df.sparkSession, _SCORES_SCHEMA), k)
        for round_filter in earlier_filters:
            top_k = materialize(update_top_k(top_k, round_filter))
        return write_scratch_table(update_top_k(top_k, last_filter))


def limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per `vector`: enough for `k` results plus the query itself.

    Each task applies the limit before the shuffle, so a very common vector does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        df.withColumn("place", row_number).filter(F.col("place") <= k + 1).drop("place")
    )


def _build_round_filters(row_count: int, tile_rows: int) -> list[Column]:
    """Return filters that hash-partition the rows into search rounds.

    The first round fits in one tile, and later rounds grow geometrically.
    """
    boundaries = [0, 1, _ROUND_GROWTH_FACTOR]
    while boundaries[-1] * tile_rows < row_count:
        boundaries.append(boundaries[-1] * _ROUND_GROWTH_FACTOR)
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(boundaries[-1]))
    return [bucket.between(start, end - 1) for start, end in pairwise(boundaries)]


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Keep each query's `k` highest scores, with their `rank`."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _search_tile(
    candidates: pa.Table, queries: pa.Table, k: int, pivot_count: int, dim: int
) -> pa.Table:
    """Return each query's top `k` candidates in one tile that score at least its `floor`."""
    vecs, query_vecs = (
        as_matrix(side["vector"], dim, np.int64) for side in (candidates, queries)
    )
    norms = squared_norms(vecs)
    # Floats multiply faster, and are exact as long as every partial sum fits in the mantissa.
    max_sq_norm = max(norms.max(initial=0), squared_norms(query_vecs).max(initial=0))
    dtype = (
        np.float32
        if max_sq_norm < 2**24
        else np.float64 if max_sq_norm < 2**53 else np.int64
    )
    pivot_table = PivotTable(
        candidates["vec_id"].to_numpy(),
        vecs.astype(dtype),
        norms.astype(float),
        as_matrix(candidates["distances"], pivot_count, np.float32).T.copy(),
    )
    results = [np.zeros((3, 0), np.int64)]
    if len(candidates):
        distances = as_matrix(queries["distances"], pivot_count, np.float32)
        thresholds = queries["floor"].fill_null(_NO_SCORE_THRESHOLD).to_pylist()
        query_inputs = (
            queries["vec_id"].to_numpy(),
            query_vecs.astype(dtype),
            distances,
            thresholds,
        )
        for *query_args, threshold in zip(*query_inputs, strict=True):
            ids, scores, _ = pivot_table.search(*query_args, k, threshold)
            results.append(np.stack([np.full_like(ids, query_args[0]), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
