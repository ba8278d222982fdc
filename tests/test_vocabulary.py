"""Vocabulary counting shuffles post texts instead of exploded tokens and is exact for any input."""

import re
from unittest.mock import Mock

import pytest

from tagtide.plans import vocabulary
from tests.support import executed_plan, rows_of, make_df

SCHEMA = "post_id bigint, text string"

EDGE_CASE_POSTS = [
    *[(1, "#aa b #aa")] * 2,
    (1, "b edited"),
    (1, None),
    *[(2, "")] * 3,
    (3, " b  @cc "),
    *[(4, None)] * 2,
    (5, "B\tb #a"),
    (6, "b"),
    *[(None, "b nobody")] * 3,
]


def shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", executed_plan(df))
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_does_not_shuffle_token_post_pairs(spark, sample_dir):
    assert shuffle_keys(vocabulary.count_tokens(spark, sample_dir)) == [
        "post_id",
        "token",
    ]


@pytest.mark.parametrize("hot_deliveries", [0, 2, 3, 1000])
def test_counts_null_duplicate_and_empty_posts_at_any_hot_key_threshold(
    spark, monkeypatch, hot_deliveries
):
    monkeypatch.setattr(vocabulary, "_HOT_DELIVERIES", hot_deliveries)
    assert rows_of(
        vocabulary.count_vocabulary(make_df(spark, SCHEMA, EDGE_CASE_POSTS))
    ) == [
        ("", 0, "word", 6, 2),
        ("#a", 2, "word", 1, 1),
        ("#aa", 3, "hashtag", 4, 1),
        ("@cc", 3, "mention", 1, 1),
        ("B\tb", 3, "word", 1, 1),
        ("b", 1, "word", 8, 3),
        ("edited", 6, "word", 1, 1),
        ("nobody", 6, "word", 3, 0),
    ]


@pytest.mark.parametrize(("hot_id", "post_count"), [(7, 1), (None, 0)])
def test_hot_post_id_is_not_aggregated_in_single_task(
    spark, monkeypatch, hot_id, post_count
):
    aggregation_spy = Mock(wraps=vocabulary._gathered_uses)
    monkeypatch.setattr(vocabulary, "_gathered_uses", aggregation_spy)
    posts_df = make_df(spark, SCHEMA, [(1, "a"), *[(hot_id, "a b")] * 2000])
    counts_df = vocabulary.count_vocabulary(posts_df)
    assert rows_of(*aggregation_spy.call_args.args) == [(1, "a")]
    assert rows_of(counts_df.select("token", "frequency", "post_count")) == [
        ("a", 2001, post_count + 1),
        ("b", 2000, post_count),
    ]
