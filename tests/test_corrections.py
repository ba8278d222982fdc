"""Test that corrected leaderboards compute each result once and never reuse stale results."""

import json
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tagtide.sources.catalog import stream_table
from tagtide.sources.topics import FileTopics
from tagtide.streaming import corrections
from tests.support import (
    InjectedCrash,
    timestamp_at,
    make_input_df,
    append_input_file,
    messages,
    post,
    make_raw_post,
    rows_of,
)


@pytest.fixture
def new_job(spark, tmp_path):
    def make_job(k=1):
        topics = FileTopics(spark, str(tmp_path / "topics"))
        return corrections.CorrectedLeaderboards(
            spark, str(tmp_path / "job"), topics, k=k
        )

    return make_job


@pytest.fixture
def job(spark, new_job):
    return new_job().seed(
        make_input_df(spark, "posts", [post(1, "#aa #aa"), post(2, "#bb")])
    )


@pytest.fixture
def send(spark, tmp_path):
    def run_batch(job, *payloads):
        append_input_file(tmp_path, "feed_messages", messages(payloads))
        job.catch_up(stream_table(spark, str(tmp_path), "feed_messages"))

    return run_batch


def make_delete_notice(post_id):
    return json.dumps({"delete": {"post_id": post_id}})


def collect_ranks(job):
    return dict(rows_of(job.result().select("token", "rank")))


def test_upserts_and_deletes_share_one_scan_of_stored_totals(job, send):
    with patch.object(job.totals, "append", wraps=job.totals.append) as append_spy:
        send(job, make_delete_notice(1), make_raw_post("#bb", post_id=3))
    written_df, _ = append_spy.call_args.args
    scans = (
        written_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .mkString("\n")
        .splitlines()
    )
    assert sum("frequency" in scan for scan in scans) == 1
    assert rows_of(job.totals.read()) == [("hashtag", "#bb", 2)]


def test_result_reuses_ranks_from_stored_leaderboards(job, new_job, send):
    send(job, make_raw_post("#bb #bb", post_id=3))
    with patch.object(corrections, "top_k", side_effect=AssertionError("ranked again")):
        assert collect_ranks(new_job()) == {"#aa": None, "#bb": 1}


def test_archive_is_ranked_before_first_batch(spark, new_job):
    job = new_job()
    assert collect_ranks(job) == {}
    assert collect_ranks(job.seed(make_input_df(spark, "posts", [post(1, "#aa")]))) == {
        "#aa": 1
    }


def test_leaderboards_with_different_k_are_not_reused(job, new_job, send):
    send(job, make_raw_post("#bb #bb", post_id=3))
    assert collect_ranks(new_job(k=2)) == {"#aa": 2, "#bb": 1}


def test_stale_leaderboards_are_not_reused_after_crash(job, send):
    send(job, "{}")
    with patch.object(job.boards, "replace", side_effect=InjectedCrash):
        with pytest.raises(StreamingQueryException, match="InjectedCrash"):
            send(job, make_delete_notice(1))
    assert collect_ranks(job) == {"#bb": 1}


def test_corrections_handle_null_duplicate_and_empty_posts(spark, new_job, send):
    archive = [
        *[post(1, "#aa @bb")] * 2,
        post(2, None),
        post(3, "#cc"),
        post(4, "#dd"),
        post(None, "#early"),
        post(None, "#late", received_at=timestamp_at(seconds=1)),
    ]
    job = new_job().seed(make_input_df(spark, "posts", archive))
    edits = {1: "@bb #aa", 2: "#aa", 3: "", 4: None, None: "#none"}
    send(
        job,
        *[make_raw_post(text, post_id=post_id) for post_id, text in edits.items()] * 2,
        None,
        ""
    )
    assert rows_of(job.result()) == [
        ("hashtag", "#aa", 2, 1),
        ("hashtag", "#dd", 1, None),
        ("hashtag", "#late", 1, None),
        ("mention", "@bb", 1, 1),
    ]
