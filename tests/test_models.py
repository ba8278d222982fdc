"""Test models against simple baselines on held-out posts, and on synthetic posts with known patterns."""

from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from tagtide.models.forecast import forecast_hashtag_volume, forecast_last_day
from tagtide.models.recommendations import recommend, recommend_hashtags
from tagtide.models.rhythms import cluster_hashtag_rhythms
from tagtide.models.suggestions import suggest_for_last_day, suggest_hashtags
from tagtide.models.themes import describe_themes, discover_post_themes
from tagtide.sources.catalog import read_table
from tests.brute_force import group_by_key
from tests.support import (
    timestamp_at,
    make_input_df,
    post,
    rows_of,
    read_input_rows,
    reference_tokenize,
)


@pytest.fixture(params=["large_sample_dir", "sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(request):
    """Whether the posts have learnable patterns. Edge-case data is random and only tests output shape."""
    return request.node.callspec.params["data_dir"] != "awkward_dir"


@pytest.fixture
def is_large(request):
    """Whether there are enough posts to require a clear margin over the baselines."""
    return request.node.callspec.params["data_dir"] == "large_sample_dir"


def split_by_day(posts):
    dated_posts = [row for row in posts if row["ts"]]
    last_day = max(row["ts"] for row in dated_posts).date()
    train_posts = [row for row in dated_posts if row["ts"].date() < last_day]
    return train_posts, [row for row in dated_posts if row["ts"].date() == last_day]


def ranked(counts):
    return sorted(counts, key=lambda token: (counts[token], token), reverse=True)


def test_forecast_outperforms_baselines(spark, data_dir, has_signal, is_large):
    train_posts, holdout_posts = split_by_day(read_input_rows(data_dir, "posts"))
    token_counts = Counter(
        token for row in train_posts for token in reference_tokenize(row["text"])
    )
    hourly_counts = Counter(
        (token, row["ts"].replace(minute=0, second=0, microsecond=0))
        for row in train_posts + holdout_posts
        for token in reference_tokenize(row["text"])
    )
    forecasts = rows_of(forecast_hashtag_volume(spark, data_dir))
    assert Counter(row[0] for row in forecasts) == {
        token: 24 for token in token_counts if token_counts[token] >= 20
    }
    errors = Counter()
    train_hours = 24 * len({row["ts"].date() for row in train_posts})
    for token, hour, actual, predicted in forecasts:
        assert hour.date() == holdout_posts[0]["ts"].date()
        assert actual == hourly_counts[token, hour] and predicted >= 0
        previous_day_count = hourly_counts[token, hour - timedelta(days=1)]
        predictions = {
            "model": predicted,
            "yesterday": previous_day_count,
            "mean": token_counts[token] / train_hours,
            "zero": 0,
        }
        errors.update(
            {name: abs(actual - prediction) for name, prediction in predictions.items()}
        )
    if has_signal:
        assert errors.pop("model") < (0.8 if is_large else 1) * min(errors.values())


def test_forecast_ignores_spikes_and_holdout_day(spark):
    hourly_count_by_day = [4, 4, 500, 4, 4, 99]
    rows = [
        post(24 * day + hour, "#steady " * count, ts=timestamp_at(days=day, hours=hour))
        for day, count in enumerate(hourly_count_by_day)
        for hour in range(24)
    ]
    forecasts = rows_of(forecast_last_day(make_input_df(spark, "posts", rows)))
    assert forecasts == [
        ("#steady", timestamp_at(days=5, hours=hour), 99, 4.0) for hour in range(24)
    ]


def test_forecast_uses_history_older_than_two_weeks(spark):
    rows = [
        post(
            24 * day + hour,
            "#seasonal " * 4 * (day < 20),
            ts=timestamp_at(days=day, hours=hour),
        )
        for day in range(30)
        for hour in range(24)
    ]
    forecast_df = forecast_last_day(make_input_df(spark, "posts", rows))
    assert rows_of(forecast_df.select("predicted")) == [(4.0,)] * 24


def test_suggestions_outperform_most_frequent_labels(
    spark, data_dir, has_signal, is_large
):
    deliveries = sorted(
        read_input_rows(data_dir, "posts"),
        key=lambda row: row["received_at"],
        reverse=True,
    )
    first_deliveries = {row["post_id"]: row for row in deliveries}.values()
    train_posts, holdout_posts = split_by_day(
        row
        for row in first_deliveries
        if row["retweeted_id"] is None and row["text"] is not None
    )
    labels = ranked(
        Counter(
            token
            for row in train_posts
            for token in set(reference_tokenize(row["text"]))
        )
    )[:100]
    suggestions = rows_of(suggest_hashtags(spark, data_dir))
    assert [row[:2] for row in suggestions] == sorted(
        (row["post_id"], rank) for row in holdout_posts for rank in (1, 2, 3)
    )
    suggestions_by_post = group_by_key(
        (post_id, token) for post_id, _, token in suggestions
    )
    assert all(
        len(tokens & set(labels)) == 3 for tokens in suggestions_by_post.values()
    )
    hits = sum(
        not suggestions_by_post[row["post_id"]].isdisjoint(
            reference_tokenize(row["text"])
        )
        for row in holdout_posts
    )
    baseline_hits = sum(
        not set(labels[:3]).isdisjoint(reference_tokenize(row["text"]))
        for row in holdout_posts
    )
    if has_signal:
        assert hits > (1.2 if is_large else 1) * baseline_hits


def test_suggestions_do_not_leak_hashtag_labels_into_features(spark):
    texts = ["sun sand #beach"] * 20 + ["snow ice #winter"] * 30
    rows = [post(post_id, text) for post_id, text in enumerate(texts)]
    rows += [
        post(-1, "sand #winter (#snow)\nice", ts=timestamp_at(days=1)),
        post(-2, "", ts=timestamp_at(days=1)),
    ]
    suggestions = rows_of(suggest_for_last_day(make_input_df(spark, "posts", rows)))
    assert suggestions == [
        (-2, 1, "#winter"),
        (-2, 2, "#beach"),
        (-1, 1, "#beach"),
        (-1, 2, "#winter"),
    ]


def test_recommendations_are_unseen_complete_and_outperform_popularity_baseline(
    spark, data_dir, has_signal, is_large
):
    posts_with_user = [
        row for row in read_input_rows(data_dir, "posts") if row["user_id"] is not None
    ]
    train_by_user, holdout_by_user = (
        group_by_key(
            (row["user_id"], token)
            for row in split
            for token in reference_tokenize(row["text"])
        )
        for split in split_by_day(posts_with_user)
    )
    author_counts = Counter(
        token for tokens in train_by_user.values() for token in tokens
    )
    candidates = [token for token in ranked(author_counts) if author_counts[token] >= 5]
    recommendations = group_by_key(
        (user, (rank, token))
        for user, rank, token in rows_of(recommend_hashtags(spark, data_dir))
    )
    assert recommendations.keys() <= train_by_user.keys()
    hits = baseline_hits = 0
    for user, seen_tokens in train_by_user.items():
        unseen_tokens = [token for token in candidates if token not in seen_tokens]
        token_by_rank = dict(recommendations.get(user, ()))
        assert sorted(token_by_rank) == list(range(1, min(10, len(unseen_tokens)) + 1))
        assert len(set(token_by_rank.values()) & set(unseen_tokens)) == len(
            token_by_rank
        )
        hits += not holdout_by_user.get(user, set()).isdisjoint(token_by_rank.values())
        baseline_hits += not holdout_by_user.get(user, set()).isdisjoint(
            unseen_tokens[:10]
        )
    if has_signal:
        assert hits > (1.15 if is_large else 1) * baseline_hits


def test_hashtag_with_hundreds_of_tied_cooccurrences_still_contributes_affinity(spark):
    texts = [f"#hub #c{i}" for i in range(200)] + [f"#z{i}" for i in range(20)]
    rows = [
        post(5 * i + copy_index, text, user_id=5 * i + copy_index)
        for i, text in enumerate(texts)
        for copy_index in range(5)
    ]
    recommendations_df = recommend(
        make_input_df(spark, "posts", [*rows, post(-1, "#hub", user_id=-1)])
    )
    assert [
        row.token[:2] for row in recommendations_df.filter("user_id = -1").collect()
    ] == ["#c"] * 10


def test_hourly_profile_clusters_have_low_inertia(spark, data_dir, has_signal):
    posts = [row for row in read_input_rows(data_dir, "posts") if row["ts"]]
    hourly_counts = Counter(
        (token, row["ts"].hour)
        for row in posts
        for token in reference_tokenize(row["text"])
    )
    token_counts = Counter(token for token, _ in hourly_counts.elements())
    assignments = rows_of(cluster_hashtag_rhythms(spark, data_dir))
    assert [row[:2] for row in assignments] == sorted(
        item for item in token_counts.items() if item[1] >= 10
    )
    profiles = np.array(
        [
            [hourly_counts[token, hour] / total for hour in range(24)]
            for token, total, _ in assignments
        ]
    )
    clusters = np.array([row[2] for row in assignments])
    assert set(clusters) == {0, 1, 2, 3}

    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.99

    def compute_inertia(labels):
        return sum(
            profiles[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    if has_signal:
        assert compute_inertia(clusters) <= 1.1 * compute_inertia(
            profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
        )


@pytest.fixture
def planted(spark):
    """Return synthetic posts on three topics in two languages, with more stop words than topic words."""
    rng = Random(0)
    rows = []
    for post_id in range(3000):
        topic, lang = ["sea", "sky", "zoo"][post_id % 3], rng.choice(["en", "es"])
        words = [f"{topic}{rng.randrange(12)}" for _ in range(4)]
        words += [f"{lang}{rng.randrange(8)}" for _ in range(6)]
        rng.shuffle(words)
        hashtag = f"#{topic}{rng.randrange(4)}" if topic != "zoo" else ""
        rows.append(
            post(
                post_id,
                " ".join([*words, hashtag]),
                lang=lang,
                ts=timestamp_at(days=post_id % 2),
            )
        )
    return make_input_df(spark, "posts", [*rows, *rows[:50], post(-1, None, ts=None)])


def test_themes_group_by_topic_not_language(planted):
    theme_rows = describe_themes(planted, themes=3).collect()
    assert len(theme_rows) == 6
    assert {row.top_words[0][:3] for row in theme_rows} == {"sea", "sky", "zoo"}
    for row in theme_rows:
        (topic,) = {word[:3] for word in row.top_words}
        assert set(row.top_hashtags) == {
            f"#{topic}{n}" for n in range(4) if topic != "zoo"
        }
        assert row.post_share == pytest.approx(1 / 3, abs=0.01)


def test_daily_theme_shares_sum_to_at_most_one(spark, data_dir, is_large):
    daily_shares = Counter()
    for row in discover_post_themes(spark, data_dir).collect():
        daily_shares[row.day] += row.post_share
    assert all(share <= 1 + 1e-9 for share in daily_shares.values())
    if is_large:
        assert len(daily_shares) == 7 and min(daily_shares.values()) > 0.7
