"""Test that every streaming job matches its single-batch result across batches and crashes.

The edge-case tables are appended in three parts in no particular order. Each part is processed by
a new job instance. For the second part, the job crashes after every commit and is restarted.
"""

from collections.abc import Callable
from datetime import timedelta
from operator import methodcaller
from typing import Any, NamedTuple

import pytest
from pyspark.sql import functions as F

from tagtide.defaults import DASHBOARD_SUBSCRIPTION, DASHBOARD_TOPIC
from tagtide.functions.tokens import HASHTAGS
from tagtide.operators.snapshots import explode_snapshots
from tagtide.queries import get_builtin_queries
from tagtide.sources.catalog import read_table, stream_table
from tagtide.sources.topics import FileTopics
from tagtide.standard_sql import get_reference_sql
from tagtide.streaming.alerts import ThresholdAlerts
from tagtide.streaming.corrections import CorrectedLeaderboards
from tagtide.streaming.deduplication import DistinctPostTotals
from tagtide.streaming.delivery import SubscriptionDelivery
from tagtide.streaming.forgetting import (
    DecayedLeaderboards,
    ExpiringTotals,
    HeavyHitters,
)
from tagtide.streaming.ingest import CleanTextIngest, EnvelopeIngest, UnifiedIngest
from tagtide.streaming.leaderboards import (
    KeyedLeaderboard,
    SnapshotLeaderboards,
    read_latest_keyed_leaderboard,
)
from tagtide.streaming.reposts import EarlyReposts
from tagtide.streaming.serving import ChartSeries, LatestCounts
from tagtide.streaming.totals import (
    FREQUENCY_HISTOGRAM_SQL,
    RunningTotals,
    ContinuousSqlQuery,
)
from tagtide.streaming.windows import (
    ClosedHourCounts,
    HashtagSessions,
    WindowLeaderboards,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    append_input_file,
    run_with_injected_crashes,
    read_input_rows,
)


class Case(NamedTuple):
    table: str
    job: type
    needs: str | None = None
    options: dict[str, Any] | None = None
    result: Callable = methodcaller("result")


def published_snapshots(job):
    records_df = job.topics.last_batch(DASHBOARD_TOPIC)
    return explode_snapshots(records_df, F.col("record_value").cast("string"))


def published_rows(job):
    leaderboard_df = read_latest_keyed_leaderboard(job.topics).withColumn(
        "frequency", F.col("frequency").cast("string")
    )
    return leaderboard_df.toDF("rank", "record_key", "record_value")


CASES = {
    "ingest_route_envelopes": Case("feed_messages", EnvelopeIngest, "topics"),
    "ingest_clean_text": Case("feed_messages", CleanTextIngest, "topics"),
    "ingest_feed_topic": Case("feed_messages", UnifiedIngest, "topics"),
    "stream_corrected_leaderboards": Case(
        "feed_messages", CorrectedLeaderboards, "topics"
    ),
    "stream_snapshot_leaderboards": Case(
        "envelope_records", SnapshotLeaderboards, "topics", result=published_snapshots
    ),
    "stream_keyed_leaderboard": Case(
        "text_records", KeyedLeaderboard, "topics", {"decode": False}, published_rows
    ),
    "dashboard_chart_series": Case("snapshot_records", ChartSeries),
    "compact_keyed_rows": Case("keyed_records", LatestCounts),
    "stream_running_totals": Case("envelope_records", RunningTotals),
    "stream_batch_sql": Case(
        "posts", ContinuousSqlQuery, options={"question": FREQUENCY_HISTOGRAM_SQL}
    ),
    "stream_dedup_counts": Case("posts", DistinctPostTotals),
    "stream_tumbling_leaderboards": Case("posts", WindowLeaderboards),
    "stream_sliding_leaderboard": Case(
        "posts",
        WindowLeaderboards,
        options={"slide": timedelta(minutes=10), "rule": HASHTAGS},
        result=lambda job: job.result().drop("kind"),
    ),
    "stream_late_counts": Case("posts", ClosedHourCounts),
    "stream_hashtag_sessions": Case("posts", HashtagSessions),
    "stream_decayed_leaderboard": Case("posts", DecayedLeaderboards),
    "stream_expiring_totals": Case("posts", ExpiringTotals),
    "stream_heavy_hitters": Case("envelope_records", HeavyHitters),
    "stream_threshold_alerts": Case(
        "envelope_records", ThresholdAlerts, "saved_totals"
    ),
    "stream_subscription_routing": Case("posts", SubscriptionDelivery, "subscriptions"),
    "stream_early_reposts": Case("posts", EarlyReposts),
}


@pytest.mark.parametrize("name", CASES)
def test_batches_restarts_and_crashes_do_not_change_the_result(
    spark, awkward_dir, tmp_path, name
):
    case = CASES[name]
    rows = read_input_rows(awkward_dir, case.table)
    if case.job is ExpiringTotals:
        rows.sort(key=lambda row: row["received_at"])
    extra_args = []
    if case.needs == "topics":
        extra_args.append(FileTopics(spark, str(tmp_path / "topics")))
    elif case.needs:
        extra_args.append(read_table(spark, awkward_dir, case.needs))

    def restart_job():
        source_df = stream_table(spark, str(tmp_path), case.table)
        if name == "stream_sliding_leaderboard":
            source_df = source_df.filter(DASHBOARD_SUBSCRIPTION.matches())
        job = case.job(spark, str(tmp_path / "job"), *extra_args, **case.options or {})
        if case.job is CorrectedLeaderboards:
            job.seed(read_table(spark, awkward_dir, "posts"))
        return job.catch_up(source_df)

    first_split = len(rows) // 2
    second_split = len(rows) * 9 // 10
    consumed_file = append_input_file(tmp_path, case.table, rows[:first_split])
    restart_job()
    consumed_file.unlink()
    append_input_file(tmp_path, case.table, rows[first_split:second_split])
    assert run_with_injected_crashes(restart_job) > 0
    append_input_file(tmp_path, case.table, rows[second_split:])
    restart_job()

    query = get_builtin_queries()[name]
    if reference_sql := get_reference_sql(query):
        with connect_duckdb(awkward_dir) as conn:
            expected = conn.sql(reference_sql).to_arrow_table()
    else:
        expected = query(spark, awkward_dir).toArrow()
    assert_same_rows(case.result(restart_job()).toArrow(), expected)
