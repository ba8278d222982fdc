"""Recommendations are computed in tasks of bounded size without changing the results."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tagtide.models import recommendations
from tagtide.operators.ranking import top_k
from tests.support import make_input_df, post, rows_of, session_settings


@pytest.fixture
def posts(spark):
    """Return synthetic posts by 200 authors, each using 4 of 40 hashtags."""
    rng = Random(0)
    tags = [f"#tag{i}" for i in range(40)]
    rows = [post(n, " ".join(rng.sample(tags, 4)), user_id=n % 200) for n in range(600)]
    return make_input_df(spark, "posts", rows)


def test_candidate_partitions_stay_within_task_row_limit(spark, posts, monkeypatch):
    partition_sizes = []

    def top_k_spy(df, *args, **kwargs):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return top_k(df, *args, **kwargs)

    monkeypatch.setattr(recommendations, "top_k", top_k_spy)
    with session_settings(spark, {"spark.tagtide.taskRows": 2000}):
        recommendations.recommend(posts)
    assert max(partition_sizes) <= 2000 < sum(partition_sizes)


def test_bucket_size_and_shuffle_joins_do_not_change_recommendations(
    posts, monkeypatch, request
):
    expected = rows_of(recommendations.recommend(posts))
    assert len(expected) == 200 * 10
    monkeypatch.setattr(recommendations, "_PLACES_PER_LANE", 3)
    assert rows_of(recommendations.recommend(posts)) == expected
    request.getfixturevalue("nothing_is_small")
    assert rows_of(recommendations.recommend(posts)) == expected
