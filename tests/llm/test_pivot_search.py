"""Test the pivot-table search against reference SQL and brute-force k-NN."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm.pivot_search import (
    PivotTable,
    choose_pivots,
    limit_duplicate_vectors,
    top_inner_products,
)
from tagtide.llm.queries import nearest_embeddings
from tagtide.operators.matrices import squared_distances, squared_norms
from tests.llm.support import run_reference_sql, write_tables
from tests.support import assert_same_rows, plan_text, rows_of, make_df

VECTORS_SCHEMA = "vec_id bigint, block array<bigint>"


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector, strict=False))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    actual = nearest_embeddings(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_reference_sql(nearest_embeddings, sample_dir))


def test_invalid_vectors_are_excluded(spark, tmp_path):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    rows += [
        (0, [0.5, -0.01]),
        (-20, [0.0, 0.0]),
        (1, [0.5, -0.01]),
        (2, [-3.0, 900.0]),
    ]
    data_dir = write_tables(tmp_path, embeddings=rows)
    actual = nearest_embeddings(spark, data_dir).toArrow()
    assert len(actual) == 6
    assert_same_rows(actual, run_reference_sql(nearest_embeddings, data_dir))


@pytest.mark.parametrize("spread", [3, 10**5, 10**9])
def test_search_is_exact_across_tiles_with_ties_duplicates_and_large_scores(
    spark, spread
):
    points = np.random.default_rng(0).integers(-spread, spread, size=(300, 3)).tolist()
    vectors = dict(enumerate(points + [points[0]] * 150))
    df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    actual = top_inner_products(
        df, F.col("block"), df.filter("vec_id % 5 = 0"), 7, tile_rows=60
    )
    assert rows_of(actual) == brute_force_knn(vectors, range(0, 450, 5), 7)


@pytest.mark.parametrize("k", [1, 40])
def test_thresholds_from_earlier_passes_preserve_ties_and_negative_scores(spark, k):
    points = np.random.default_rng(1).integers(1, 4, size=(300, 2)).tolist()
    vectors = dict(enumerate(points)) | {0: [-1, -2], 50: [0, 0]}
    df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    actual = top_inner_products(
        df, F.col("block"), df.filter("vec_id % 50 = 0"), k, tile_rows=8
    )
    assert rows_of(actual) == brute_force_knn(vectors, range(0, 300, 50), k)


def test_excess_duplicate_vectors_are_dropped_before_shuffle(spark):
    vectors = {vec_id: [5, 5] for vec_id in range(200)} | {200: [9, 0], 201: [-1, 2]}
    df = make_df(spark, "vec_id bigint, vector array<bigint>", vectors.items())
    limited_df = limit_duplicate_vectors(df.repartition(3), 4)
    assert [row[0] for row in rows_of(limited_df.select("vec_id"))] == [
        0,
        1,
        2,
        3,
        4,
        200,
        201,
    ]
    assert "5, Partial" in plan_text(limited_df)
    actual = top_inner_products(df, F.col("vector"), df, 4)
    assert rows_of(actual) == brute_force_knn(vectors, vectors, 4)


def test_search_prunes_candidates_below_score_threshold():
    vectors = np.arange(100.0)[:, None]
    table = PivotTable(
        np.arange(100), vectors, squared_norms(vectors), vectors.T.copy()
    )
    ids, scores, num_scored = table.search(2, vectors[2], vectors[2], 10, floor=196)
    assert (list(ids), list(scores), num_scored) == ([99, 98], [198, 196], 2)
    assert table.search(2, vectors[2], vectors[2], 10, floor=199)[2] == 0


def test_handles_duplicate_ids_ragged_vectors_and_overflow(spark):
    valid_vectors = {1: [2, 1], 2: [3], 3: [], 4: [1, 1, 5]}
    ignored_rows = [
        (1, [2, 1]),
        (1, [0, 9]),
        (2, None),
        (None, [9]),
        (5, [2**31]),
        (6, [None]),
    ]
    df = make_df(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *ignored_rows])
    actual = top_inner_products(df, F.col("block"), df)
    assert rows_of(actual) == brute_force_knn(valid_vectors, valid_vectors, 20)


def test_bounds_prune_most_candidates_for_low_rank_data():
    rng = np.random.default_rng(0)
    vectors = np.floor(20 * rng.normal(size=(5000, 4)) @ rng.normal(size=(4, 64)))
    distances = np.sqrt(squared_distances(vectors, choose_pivots(vectors, 32))).astype(
        np.float32
    )
    table = PivotTable(np.arange(5000), vectors, squared_norms(vectors), distances.T)
    total_scored = 0
    for query_id in range(50):
        products = vectors @ vectors[query_id]
        assert (
            table.score_bounds(vectors[query_id], distances[query_id]) >= products
        ).all()
        _, scores, num_scored = table.search(
            query_id, vectors[query_id], distances[query_id], 10
        )
        assert list(scores) == sorted(np.delete(products, query_id), reverse=True)[:10]
        total_scored += num_scored
    assert total_scored < 0.05 * 50 * 5000
