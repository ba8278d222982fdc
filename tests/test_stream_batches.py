"""Test the behavior of the streaming jobs in individual micro-batches. All input is synthetic."""

import json
import logging
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tagtide.operators.matching import Subscription
from tagtide.sources.catalog import BATCH_BYTES_SETTING, SCHEMAS, stream_table
from tagtide.sources.topics import FileTopics
from tagtide.streaming import end_to_end
from tagtide.streaming.alerts import ThresholdAlerts
from tagtide.streaming.corrections import CorrectedLeaderboards
from tagtide.streaming.deduplication import DistinctPostTotals
from tagtide.streaming.delivery import SubscriptionDelivery
from tagtide.streaming.forgetting import (
    DecayedLeaderboards,
    ExpiringTotals,
    stream_expiring_totals,
)
from tagtide.streaming.ingest import CleanTextIngest, EnvelopeIngest, UnifiedIngest
from tagtide.streaming.leaderboards import SnapshotLeaderboards
from tagtide.streaming.reposts import EarlyReposts
from tagtide.streaming.serving import LatestCounts
from tagtide.streaming.totals import TOTALS_SCHEMA, RunningTotals, ContinuousSqlQuery
from tagtide.streaming.windows import (
    ClosedHourCounts,
    HashtagSessions,
    WindowLeaderboards,
)
from tagtide.workspace import cached
from tests.support import (
    timestamp_at,
    make_envelopes,
    make_input_df,
    append_input_file,
    messages,
    post,
    make_raw_post,
    make_record,
    rows_of,
    session_settings,
    make_df,
)

OWL_SUBSCRIPTION = Subscription(keywords=["owl"])


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def topics(spark, tmp_path):
    return FileTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends an input batch, runs a job and returns its result rows."""

    def run_batch(job, table, rows):
        append_input_file(tmp_path, table, rows)
        return rows_of(job.catch_up(stream_table(spark, str(tmp_path), table)).result())

    return run_batch


def read_published_values(topics, topic_name):
    return [
        row.record_value.decode()
        for row in topics.read([topic_name]).orderBy("offset_no").collect()
    ]


def test_routing_records_rejects_and_counts_forwarded_posts(
    spark, folder, topics, feed
):
    job = EnvelopeIngest(spark, folder, topics, OWL_SUBSCRIPTION)
    payloads = [
        make_raw_post("owl a#b x@y"),
        make_raw_post("owl #"),
        make_raw_post("owl"),
        "{",
        '{"text": 5}',
    ]
    feed(job, "feed_messages", messages(payloads))
    assert list(map(json.loads, read_published_values(topics, "mention"))) == [
        {"text": "owl a#b x@y"}
    ]
    assert rows_of(job.forwarded.read()) == [("hashtag", 2), ("mention", 1)]
    assert rows_of(job.rejects.read().select("payload", "reason")) == [
        ("{", "malformed"),
        ('{"text": 5}', "no_text"),
    ]


def test_ingest_deduplicates_messages_and_logs_once_per_hundred_posts(
    spark, folder, topics, feed, caplog
):
    caplog.set_level(logging.INFO, "tagtide")
    input_messages = messages([make_raw_post("#aa")] * 320)
    for batch in (input_messages[:99], input_messages[:250], input_messages):
        rows = feed(UnifiedIngest(spark, folder, topics), "feed_messages", batch)
    assert len(rows) == 2 * len(input_messages)
    log_messages = [
        record.message for record in caplog.records if record.name.startswith("tagtide")
    ]
    assert log_messages == [
        f"{count} posts forwarded to hashtag" for count in (100, 200, 300)
    ]


def test_clean_text_ingest_publishes_json_string_literals(spark, folder, topics, feed):
    job = CleanTextIngest(spark, folder, topics, OWL_SUBSCRIPTION, "texts")
    audit_rows = feed(
        job,
        "feed_messages",
        messages([make_raw_post('owl\n"é"'), make_raw_post("owl", user=None)]),
    )
    assert audit_rows == [(1, "someone", 'owl ""')]
    assert read_published_values(topics, "texts") == [json.dumps('owl ""')]
    assert rows_of(job.rejects.read().select("message_id", "reason")) == [
        (2, "no_author")
    ]


def test_each_batch_publishes_full_leaderboard_unless_it_is_empty(
    spark, folder, topics, feed
):
    job = SnapshotLeaderboards(spark, folder, topics, dashboard_topic="boards", k=2)
    for text in ["none", "#aa #bb #aa #ab", "none", "#ab #cc"]:
        feed(job, "envelope_records", make_envelopes(text))
    assert read_published_values(topics, "boards") == [
        *['{"#aa":2,"#bb":1}'] * 2,
        '{"#ab":2,"#aa":2}',
    ]


def test_idle_triggers_republish_leaderboard_with_new_timestamp(
    spark, tmp_path, folder, topics
):
    append_input_file(tmp_path, "envelope_records", make_envelopes("#aa"))
    job = SnapshotLeaderboards(
        spark, folder, topics, dashboard_topic="boards", every_tick=True
    )
    stage = end_to_end.Stage(
        job, stream_table(spark, str(tmp_path), "envelope_records")
    )
    with end_to_end.running([stage], "1 second") as (query,):
        while len(query.recentProgress) < 3:
            assert not query.awaitTermination(0.05)
    published = topics.read(["boards"]).collect()
    assert len({row.sent_at for row in published}) == len(published) >= 3
    assert {row.record_value for row in published} == {b'{"#aa":1}'}


def test_corrections_demote_top_token_on_published_leaderboard(
    spark, folder, topics, feed
):
    job = CorrectedLeaderboards(spark, folder, topics, "boards", k=1)
    job.seed(
        make_input_df(
            spark, "posts", [post(1, "#aa #aa #aa"), post(2, "#bb #bb"), post(3, "#cc")]
        )
    )
    deletes = [json.dumps({"delete": {"post_id": post_id}}) for post_id in (1, 9)]
    feed(job, "feed_messages", messages([*deletes, "{}"]))
    next_batch = messages(
        [make_raw_post("#bb", post_id=2), make_raw_post("#zz #zz", post_id=9)],
        first_id=4,
    )
    totals = feed(job, "feed_messages", next_batch)
    assert totals == [("hashtag", "#bb", 1, None), ("hashtag", "#cc", 1, 1)]
    assert read_published_values(topics, "boards") == ['{"#bb":2}', '{"#cc":1}']
    assert rows_of(job.set_aside.read().select("payload")) == [("{}",)]


def test_mentions_can_be_published_to_separate_dashboard_topic(
    spark, folder, topics, feed
):
    job = SnapshotLeaderboards(
        spark, folder, topics, dashboard_topic="tags", mention_topic="names"
    )
    feed(
        job,
        "envelope_records",
        make_envelopes("#aa @bb") + make_envelopes("#aa @bb", topic="mention"),
    )
    assert (
        read_published_values(topics, "tags"),
        read_published_values(topics, "names"),
    ) == (['{"#aa":1}'], ['{"@bb":1}'])


def test_running_totals_write_only_changed_rows(spark, folder, feed):
    job = RunningTotals(spark, folder)
    feed(job, "envelope_records", make_envelopes("#aa #bb"))
    totals = feed(job, "envelope_records", make_envelopes("#bb"))
    assert totals == [("hashtag", "#aa", 1), ("hashtag", "#bb", 2)]
    assert rows_of(job.totals.read_last_commit().select("token")) == [("#bb",)]


def test_sql_query_is_validated_eagerly_and_runs_on_empty_totals(spark, folder, feed):
    with pytest.raises(AnalysisException):
        ContinuousSqlQuery(spark, folder, "SELECT missing FROM totals")
    job = ContinuousSqlQuery(
        spark, folder, "SELECT count(*), sum(frequency) * 0.5D FROM totals"
    )
    assert feed(job, "posts", [post(1, "none")]) == [(0, None)]
    assert feed(job, "posts", [post(2, "#aa #aa")]) == [(1, 1.0)]


def test_sql_query_does_not_unpersist_batch(spark, folder):
    job = ContinuousSqlQuery(spark, folder, "SELECT token FROM totals")
    with cached(make_df(spark, TOTALS_SCHEMA, [("hashtag", "#aa", 1)])) as batch_df:
        job.write_batch(batch_df, "first")
        assert batch_df.storageLevel.useMemory


def test_latest_counts_rerank_on_decrease_and_quarantine_invalid_records(
    spark, folder, feed
):
    job = LatestCounts(spark, folder, k=1)
    entries = [(b"#aa", "9"), (b"#bb", "5"), (b"#aa", "1"), (b"#bb", None), (None, "7")]
    records = [
        make_record("ranking", n, value, record_key=key)
        for n, (key, value) in enumerate(entries)
    ]
    feed(job, "keyed_records", records[:2])
    counts = feed(job, "keyed_records", records[2:])
    assert [row[2:] for row in counts] == [("#aa", 2, 1, False), ("#bb", 1, 5, True)]
    assert rows_of(job.quarantine.read().select("offset_no")) == [(3,), (4,)]


def test_alerts_fire_in_batch_that_crosses_threshold(spark, folder, feed):
    job = ThresholdAlerts(
        spark, folder, make_df(spark, SCHEMAS["saved_totals"], [("#aa", 8)])
    )
    assert feed(job, "envelope_records", make_envelopes("#aa")) == []
    assert feed(job, "envelope_records", make_envelopes("#aa " * 91)) == [
        ("#aa", 10),
        ("#aa", 100),
    ]
    assert feed(job, "envelope_records", make_envelopes("#aa")) == [
        ("#aa", 10),
        ("#aa", 100),
    ]


def test_deduplication_keeps_earliest_delivery_across_batches(spark, folder, feed):
    job = DistinctPostTotals(spark, folder)
    late_post, early_post = post(1, "#late", received_at=timestamp_at(days=9)), post(
        1, "#early"
    )
    assert feed(job, "posts", [late_post, late_post]) == [("hashtag", "#late", 1)]
    assert feed(job, "posts", [early_post]) == [("hashtag", "#early", 1)]
    assert feed(job, "posts", [early_post, late_post]) == [("hashtag", "#early", 1)]


def test_late_post_merges_two_sessions(spark, folder, feed):
    job = HashtagSessions(spark, folder)
    posts = [post(hours, "#aa", ts=timestamp_at(hours=hours)) for hours in (0, 2, 3)]
    assert len(feed(job, "posts", posts)) == 3
    assert feed(job, "posts", [post(9, "#aa", ts=timestamp_at(hours=2.5))]) == [
        ("#aa", timestamp_at(), timestamp_at(), 1),
        ("#aa", timestamp_at(hours=2), timestamp_at(hours=3), 3),
    ]


def test_posts_received_after_window_closes_go_to_late_posts_table(spark, folder, feed):
    job = ClosedHourCounts(spark, folder)
    rows = [
        post(delay, "#aa", received_at=timestamp_at(minutes=70, microseconds=delay))
        for delay in (0, 1)
    ]
    assert feed(job, "posts", rows) == [(timestamp_at(), "#aa", 1, 1)]
    assert rows_of(job.late_posts.read().select("post_id")) == [(1,)]


def test_max_lateness_closes_old_windows(spark, folder, feed):
    job = WindowLeaderboards(spark, folder, max_lateness=timedelta(hours=1))
    initial_rows = feed(
        job, "posts", [post(1, "#aa"), post(2, "#bb", ts=timestamp_at(days=1))]
    )
    assert len(initial_rows) == 2
    assert feed(job, "posts", [post(3, "#aa")]) == initial_rows


def test_post_without_tokens_advances_expiry_watermark(spark, folder, feed):
    job = ExpiringTotals(spark, folder)
    assert (
        len(
            feed(
                job,
                "posts",
                [post(1, "#aa"), post(2, None, received_at=timestamp_at(days=1))],
            )
        )
        == 1
    )
    assert (
        feed(
            job,
            "posts",
            [post(3, "none", received_at=timestamp_at(days=1, microseconds=1))],
        )
        == []
    )


def test_expiring_totals_write_only_updated_and_expired_tokens(spark, folder, feed):
    job = ExpiringTotals(spark, folder)
    feed(
        job,
        "posts",
        [post(1, "#old"), post(2, "#idle #used", received_at=timestamp_at(hours=20))],
    )
    totals = feed(job, "posts", [post(3, "#used", received_at=timestamp_at(hours=30))])
    assert [(row[1], row[4]) for row in totals] == [("#idle", 1), ("#used", 2)]
    assert {row.token for row in job.runs.read_last_commit().collect()} == {
        "",
        "#old",
        "#used",
    }


def test_expiring_totals_accept_unordered_backlog_but_reject_late_batch(
    spark, tmp_path, folder
):
    def append_and_count(*hours):
        for hour in hours:
            append_input_file(
                tmp_path,
                "posts",
                [post(hour, "#aa", received_at=timestamp_at(hours=hour))],
            )
        source_df = stream_table(spark, str(tmp_path), "posts", whole_backlog=True)
        return rows_of(ExpiringTotals(spark, folder).catch_up(source_df).result())

    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        assert append_and_count(0, 40, 20) == [
            ("hashtag", "#aa", timestamp_at(), timestamp_at(hours=40), 3)
        ]
    with pytest.raises(StreamingQueryException, match="10:00:00 back"):
        append_and_count(30)


def test_decay_reranks_only_batch_tokens_until_rounding_causes_tie(spark, folder, feed):
    job = DecayedLeaderboards(spark, folder, k=1)
    feed(job, "posts", [post(1, "#aa #aa #aa #bb #bb #zz")])
    assert feed(job, "posts", [post(2, "#cc", ts=timestamp_at(hours=6))])[0][2] == "#aa"
    assert rows_of(job.totals.read_last_commit().select("token")) == [("#cc",)]
    assert (
        feed(job, "posts", [post(3, "none", ts=timestamp_at(days=10))])[0][2] == "#zz"
    )
    (row,) = feed(job, "posts", [post(4, "#zz", ts=timestamp_at(days=400))])
    assert row[2:] == ("#zz", pytest.approx(1), 2)


@pytest.mark.parametrize("tolerate_loss", [True, False])
def test_file_deleted_after_planning_fails_unless_loss_is_tolerated(
    spark, tmp_path, folder, tolerate_loss
):
    file_to_delete = append_input_file(
        tmp_path, "envelope_records", make_envelopes("#lost")
    )
    append_input_file(tmp_path, "envelope_records", make_envelopes("#kept"))

    class FileDeletingTotals(RunningTotals):
        def _run_batch(self, batch_df, batch_id):
            file_to_delete.unlink()
            super()._run_batch(batch_df, batch_id)

    job = FileDeletingTotals(spark, folder)
    source_df = stream_table(spark, str(tmp_path), "envelope_records", tolerate_loss)
    if tolerate_loss:
        assert rows_of(job.catch_up(source_df).result()) == [("hashtag", "#kept", 1)]
    else:
        with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
            job.catch_up(source_df)


def test_expiring_totals_of_unordered_archive_are_independent_of_batch_size(
    spark, sample_dir
):
    expected = rows_of(stream_expiring_totals(spark, sample_dir))
    with session_settings(spark, {BATCH_BYTES_SETTING: 200_000}):
        assert rows_of(stream_expiring_totals(spark, sample_dir)) == expected


def test_reposts_are_buffered_until_original_post_arrives(spark, folder, feed):
    job = EarlyReposts(spark, folder)
    reposts = [
        post(m, "", retweeted_id=1, ts=timestamp_at(minutes=m))
        for m in (29, 30, 90, 91)
    ]
    assert feed(job, "posts", reposts) == []
    assert feed(job, "posts", [post(1, "", ts=timestamp_at(minutes=30))]) == [
        (1, 2, 1, timestamp_at(minutes=30))
    ]


def test_subscriber_reads_only_its_own_deliveries(spark, folder, feed):
    rows = [
        {"subscription_id": sub_id, "keywords": ["owl", "OWL"]} for sub_id in (-1, 1, 2)
    ]
    job = SubscriptionDelivery(
        spark, folder, make_input_df(spark, "subscriptions", rows), buckets=2
    )
    assert len(feed(job, "posts", [post(7, "Owl"), post(8, "owls")])) == 3
    assert rows_of(job.deliveries_of(-1)) == [(-1, 7, timestamp_at(), True)]


def test_new_input_propagates_through_running_stages(spark, tmp_path, folder, topics):
    append_input_file(tmp_path, "feed_messages", [])
    source_df = stream_table(spark, str(tmp_path), "feed_messages")
    stages = end_to_end.build_dashboard_stages(
        source_df, folder, topics, OWL_SUBSCRIPTION
    )
    with end_to_end.running(stages, "200 milliseconds") as queries:
        for total in (1, 2):
            append_input_file(
                tmp_path,
                "feed_messages",
                messages([make_raw_post("owl #aa")], first_id=total),
            )
            for query in queries:
                query.processAllAvailable()
            chart_df = stages[-1].job.result().select("labels", "counts")
            assert rows_of(chart_df) == [(["#aa"], [total])]
    assert not spark.streams.active


def test_stage_failure_stops_all_stages(spark, tmp_path, folder):
    append_input_file(tmp_path, "posts", [post(1, "#aa")])
    source_df = stream_table(spark, str(tmp_path), "posts")
    failing_job = ContinuousSqlQuery(
        spark, f"{folder}/failing", "SELECT int(token) FROM totals"
    )
    jobs = [HashtagSessions(spark, f"{folder}/sound"), failing_job]
    with pytest.raises(StreamingQueryException):
        end_to_end.run_stages(
            [end_to_end.Stage(job, source_df) for job in jobs], "1 second"
        )
    assert not spark.streams.active
