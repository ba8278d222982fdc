"""Tests for incremental table loads, idempotency and crash recovery. All rows are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tagtide.plans.feed import write_typed_feed
from tagtide.plans.maintenance import (
    CurrentPosts,
    DailyCounts,
    MergedTotals,
    apply_delete_notices,
)
from tagtide.plans.snapshots import write_entry_history
from tagtide.sources.catalog import SCHEMAS
from tagtide.sources.tables import Table
from tests.support import (
    InjectedCrash,
    timestamp_at,
    crash_after_each_commit,
    make_envelopes,
    make_input_df,
    messages,
    post,
    make_raw_post,
    make_record,
    rows_of,
    run_with_injected_crashes,
    make_df,
)


def test_overlapping_and_interrupted_merges_count_each_record_once(spark, tmp_path):
    saved_totals_df = make_df(
        spark, SCHEMAS["saved_totals"], [("#old", 2**31), ("#idle", 1)]
    )
    envelopes = make_envelopes("#old #new", "#old", "#new #newer")

    def merge(records):
        totals = MergedTotals(spark, str(tmp_path)).seed(saved_totals_df)
        return totals.merge(make_input_df(spark, "envelope_records", records))

    assert run_with_injected_crashes(lambda: merge(envelopes[:2])) == 3
    totals = merge(envelopes[1:])
    assert rows_of(totals.merged_offsets()) == [("hashtag", 0, 0, 2)]
    assert rows_of(totals.read()) == [
        ("#idle", 1, "kept"),
        ("#new", 2, "inserted"),
        ("#newer", 1, "inserted"),
        ("#old", 2**31 + 2, "updated"),
    ]


def test_records_filling_offset_gap_are_counted_once_after_aborted_merge(
    spark, tmp_path
):
    envelopes = make_envelopes(
        "#first", "#second", "#third", "#fourth", first_offset=4094
    )

    def merge(*indices):
        records_df = make_input_df(
            spark, "envelope_records", [envelopes[i] for i in indices]
        )
        return MergedTotals(spark, str(tmp_path)).merge(records_df)

    merge(0, 2)
    with crash_after_each_commit(), pytest.raises(InjectedCrash):
        merge(3)
    assert run_with_injected_crashes(lambda: merge(0, 1, 2)) == 2
    totals = merge(0, 1, 2, 3)
    assert rows_of(totals.read().select("frequency")) == [(1,)] * 4
    assert rows_of(totals.merged_offsets()) == [("hashtag", 0, 4094, 4097)]


def test_late_arriving_rows_for_loaded_day_are_logged(spark, tmp_path, caplog):
    rows, counts = [post(post_id, "#one") for post_id in range(3)], DailyCounts(
        spark, str(tmp_path)
    )
    counts.load(make_input_df(spark, "posts", rows[:1]))
    assert "landed" not in caplog.text
    counts.load(make_input_df(spark, "posts", rows))
    assert "2 rows landed for 2024-02-26 after it was loaded" in caplog.text


def test_upsert_keeps_latest_delivery_regardless_of_merge_order(spark, tmp_path):
    archived_posts = [
        post(1, "tied", received_at=timestamp_at(seconds=5)),
        post(2, "late", received_at=timestamp_at(days=1)),
    ]
    newer_feed = messages(
        [make_raw_post("newer", post_id=post_id) for post_id in (1, 2, 3)], first_id=5
    )
    older_feed = messages(
        [make_raw_post("older", post_id=3), '{"delete": {"post_id": 1}}']
    )
    archive = CurrentPosts(spark, str(tmp_path)).seed(
        make_input_df(spark, "posts", archived_posts)
    )
    for feed in (newer_feed, older_feed, older_feed):
        archive.merge(make_input_df(spark, "feed_messages", feed))
    assert rows_of(archive.read().select("post_id", "text", "outcome")) == [
        (1, "newer", "updated"),
        (2, "late", "kept"),
        (3, "newer", "inserted"),
    ]
    assert rows_of(archive.set_aside().select("message_id")) == [(2,)]


def test_delete_preserves_reposts_and_is_idempotent(spark, tmp_path):
    posts_df = make_input_df(
        spark, "posts", [*[post(1, "#one")] * 2, post(2, "#one", retweeted_id=1)]
    )
    notices_df = make_input_df(
        spark, "feed_messages", messages(['{"delete": {"post_id": 1}}'] * 2)
    )
    archive = Table(spark, str(tmp_path), SCHEMAS["posts"])
    changes_df = apply_delete_notices(posts_df, notices_df, archive.path)
    assert rows_of(changes_df) == [("hashtag", "#one", 2, 1)]
    assert rows_of(apply_delete_notices(archive.read(), notices_df, archive.path)) == []
    assert rows_of(archive.read().select("post_id")) == [(2,)]


def test_daily_load_writes_only_affected_partitions(spark, tmp_path):
    rows = [
        post(1, "#one"),
        post(2, "#one", ts=timestamp_at(days=1)),
        post(3, "#one #one", received_at=timestamp_at(days=2)),
        post(4, "#one", ts=None, received_at=timestamp_at(days=2)),
    ]

    def load(before=None):
        return DailyCounts(spark, str(tmp_path)).load(
            make_input_df(spark, "posts", rows), before
        )

    assert (
        load(before=date(2024, 2, 27)).read().select(F.sum("frequency")).first()[0] == 1
    )
    assert run_with_injected_crashes(load) == 5
    counts = load()
    assert rows_of(counts.read().select("day", "frequency", "last_load")) == [
        (date(2024, 2, 26), 3, date(2024, 2, 28)),
        (date(2024, 2, 27), 1, date(2024, 2, 27)),
    ]
    assert rows_of(counts.quarantined().select("post_id")) == [(4,)]
    assert [path.name for path in tmp_path.glob("counts/*-2024-02-28/day=*")] == [
        "day=2024-02-26"
    ]


def test_invalid_input_is_quarantined_unchanged(spark, tmp_path):
    feed_df = make_input_df(
        spark, "feed_messages", messages(["{}", None, "[1]", '{"text": '])
    )
    typed_feed = write_typed_feed(feed_df, str(tmp_path / "feed"))
    assert rows_of(typed_feed.accepted.select("message_id")) == [(1,)]
    assert rows_of(typed_feed.quarantined) == rows_of(feed_df)[1:]

    payloads = ['{"#one": 2, "@ann": 1}', "{}", '{"#one": 1.5}', b"\xff", None]
    snapshots_df = make_input_df(
        spark,
        "snapshot_records",
        [make_record("board", *item) for item in enumerate(payloads)],
    )
    history = write_entry_history(snapshots_df, str(tmp_path / "entries"))
    assert rows_of(history.accepted.select("entry_no", "kind")) == [
        (1, "hashtag"),
        (2, "mention"),
    ]
    assert rows_of(history.quarantined) == rows_of(snapshots_df)[2:]
