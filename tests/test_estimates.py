"""Test that approximate queries match exact results within their stated error bounds."""

import json
import math
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import timedelta
from itertools import combinations

import pytest

from tagtide.plans import estimates
from tagtide.plans.audiences import similar_audience_hashtags
from tagtide.sources.catalog import BATCH_BYTES_SETTING
from tagtide.streaming.forgetting import stream_heavy_hitters
from tests.brute_force import group_by_key
from tests.support import (
    append_input_file,
    make_record,
    rows_of,
    session_settings,
    read_input_rows,
    reference_tokenize,
)


def envelope_occurrences(data_dir):
    for row in read_input_rows(data_dir, "envelope_records"):
        with suppress(AttributeError, KeyError, TypeError, ValueError):
            prefix = {"hashtag": "#", "mention": "@"}[row["topic"]]
            hour = row["sent_at"].replace(minute=0, second=0, microsecond=0)
            for token in reference_tokenize(
                json.loads(row["record_value"].decode())["text"], prefix
            ):
                yield row["topic"], hour, token


def test_token_frequencies_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir
):
    posts = read_input_rows(data_dir, "posts")
    exact_counts = Counter(
        token for post in posts for token in reference_tokenize(post["text"], "#@")
    )
    actual = rows_of(estimates.approx_token_frequencies(spark, data_dir))
    assert [token for token, _ in actual] == sorted(
        r["token"] for r in read_input_rows(data_dir, "saved_totals")
    )
    errors = [estimate - exact_counts[token] for token, estimate in actual]
    assert min(errors) >= 0
    assert (
        sum(error > math.ceil(exact_counts.total() / 10_000) for error in errors)
        <= len(errors) / 100
    )


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_author_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_authors = group_by_key(
        ((token, post["ts"].date()), post["user_id"])
        for post in read_input_rows(data_dir, "posts")
        if post["ts"] and post["user_id"] is not None
        for token in reference_tokenize(post["text"])
    )
    actual = rows_of(estimates.approx_hashtag_authors(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(daily_authors)
    cumulative_authors = defaultdict(set)
    for token, day, day_authors, authors_to_date in actual:
        cumulative_authors[token] |= daily_authors[token, day]
        assert day_authors == pytest.approx(
            len(daily_authors[token, day]), rel=0.05, abs=1
        )
        assert authors_to_date == pytest.approx(
            len(cumulative_authors[token]), rel=0.05, abs=1
        )


def test_vocabulary_growth(spark, data_dir):
    hourly_tokens = defaultdict(list)
    for kind, hour, token in envelope_occurrences(data_dir):
        hourly_tokens[kind, hour].append(token)
    actual = rows_of(estimates.approx_vocabulary_growth(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(hourly_tokens)
    cumulative_counts = defaultdict(Counter)
    for kind, hour, occurrences, vocabulary_size in actual:
        cumulative_counts[kind].update(hourly_tokens[kind, hour])
        assert occurrences == cumulative_counts[kind].total()
        assert vocabulary_size == pytest.approx(
            len(cumulative_counts[kind]), rel=0.05, abs=2
        )


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_delay_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    delays = defaultdict(list)
    for post in read_input_rows(data_dir, "posts"):
        if post["ts"]:
            delays[post["ts"].date()].append(
                (post["received_at"] - post["ts"]) / timedelta(seconds=1)
            )
    actual = rows_of(estimates.approx_delay_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (d, p) for d in sorted(delays) for p in (500, 900, 990, 999)
    ]
    for day, permille, deliveries, delay in actual:
        assert deliveries == len(delays[day])
        ranks = [
            rank for rank, value in enumerate(sorted(delays[day]), 1) if value == delay
        ]
        assert (
            min(abs(rank - deliveries * permille / 1000) for rank in ranks)
            <= deliveries / 2000 + 1
        )


def assert_heavy_hitters(spark, data_dir):
    exact_counts = Counter(
        (kind, token) for kind, _, token in envelope_occurrences(data_dir)
    )
    totals = Counter(kind for kind, _ in exact_counts.elements())
    actual = rows_of(stream_heavy_hitters(spark, data_dir))
    required = {
        (kind, token)
        for (kind, token), n in exact_counts.items()
        if n >= 0.002 * totals[kind]
    }
    assert required and required <= {row[:2] for row in actual}
    for kind, token, estimate, total in actual:
        assert total == totals[kind]
        assert exact_counts[kind, token] >= 0.001 * total
        assert abs(estimate - exact_counts[kind, token]) <= 0.0005 * total


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters(spark, data_dir)


def test_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark, tmp_path):
    for batch in range(3):
        texts = [
            " ".join(f"#rare{batch}-{row}-{n}" for n in range(450)) + " #steady"
            for row in range(150)
        ]
        texts.append(f"#burst{batch} " * (200 + 150 * batch))
        values = [json.dumps({"text": text}) for text in texts]
        append_input_file(
            tmp_path,
            "envelope_records",
            [make_record("hashtag", 1000 * batch + n, v) for n, v in enumerate(values)],
        )
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        assert_heavy_hitters(spark, str(tmp_path))


def test_similar_audiences_are_exact_and_complete(spark, data_dir):
    posts = [
        post
        for post in read_input_rows(data_dir, "posts")
        if post["user_id"] is not None
    ]
    audiences = group_by_key(
        (token, post["user_id"])
        for post in posts
        for token in reference_tokenize(post["text"])
    )
    eligible = sorted(
        (token, users) for token, users in audiences.items() if len(users) >= 5
    )
    pairs = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    }
    expected = {pair for pair in pairs if pair[-1] >= 0.3}
    actual = rows_of(similar_audience_hashtags(spark, data_dir))
    assert expected
    assert actual == sorted(expected)
