"""Streaming commands. Each returns a DataFrame, and its docstring is used as the CLI help text."""

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tagtide.cli.batch import subscription_from_args
from tagtide.functions.tokens import HASHTAG, MENTION
from tagtide.sources.catalog import TOPIC_LOGS, read_table, stream_table
from tagtide.sources.feed import stream_json_lines, topic_messages
from tagtide.sources.topics import FileTopics, KafkaTopics, Topics
from tagtide.streaming import end_to_end
from tagtide.streaming.alerts import ThresholdAlerts
from tagtide.streaming.corrections import CorrectedLeaderboards
from tagtide.streaming.deduplication import DistinctPostTotals
from tagtide.streaming.delivery import SubscriptionDelivery
from tagtide.streaming.end_to_end import Stage
from tagtide.streaming.forgetting import (
    DecayedLeaderboards,
    ExpiringTotals,
    HeavyHitters,
)
from tagtide.streaming.ingest import CleanTextIngest, EnvelopeIngest, UnifiedIngest
from tagtide.streaming.job import StreamJob
from tagtide.streaming.leaderboards import KeyedLeaderboard, SnapshotLeaderboards
from tagtide.streaming.reposts import EarlyReposts
from tagtide.streaming.serving import ChartSeries, LatestCounts
from tagtide.streaming.totals import RunningTotals, ContinuousSqlQuery
from tagtide.streaming.windows import (
    ClosedHourCounts,
    HashtagSessions,
    WindowLeaderboards,
)

# Maps each `follow` job to its class, streaming source table and static input tables.
CONSUMER_JOBS: dict[str, tuple[Callable[..., StreamJob], str, list[str]]] = {
    "totals": (RunningTotals, "envelope_records", []),
    "alerts": (ThresholdAlerts, "envelope_records", ["saved_totals"]),
    "heavy-hitters": (HeavyHitters, "envelope_records", []),
    "charts": (ChartSeries, "snapshot_records", []),
    "latest-counts": (LatestCounts, "keyed_records", []),
    "distinct-totals": (DistinctPostTotals, "posts", []),
    "expiring-totals": (ExpiringTotals, "posts", []),
    "decayed": (DecayedLeaderboards, "posts", []),
    "closed-hours": (ClosedHourCounts, "posts", []),
    "sessions": (HashtagSessions, "posts", []),
    "early-reposts": (EarlyReposts, "posts", []),
    "deliveries": (SubscriptionDelivery, "posts", ["subscriptions"]),
}


def _create_topics(spark: SparkSession, args: Namespace) -> Topics:
    if args.brokers:
        options = dict(option.split("=", 1) for option in args.kafka_options)
        return KafkaTopics(spark, args.brokers, options, args.retry_window)
    return FileTopics(spark, args.topics or f"{args.folder}/topics")


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.raw_topic:
        return topic_messages(_create_topics(spark, args).stream([args.raw_topic]))
    if not args.data:
        raise SystemExit("Give the feed with --data or --raw-topic.")
    if args.json_lines:
        return stream_json_lines(spark, args.data)
    return stream_table(spark, args.data, "feed_messages")


def _get_topic_routes(args: Namespace) -> dict[str, str]:
    return {HASHTAG: args.hashtag_topic, MENTION: args.mention_topic}


def _run(args: Namespace, *stages: Stage) -> DataFrame:
    """Run the stages in the mode selected by `args` and return the last stage's result."""
    if args.peek:
        return stages[-1].job.result()
    if args.once:
        end_to_end.catch_up(stages)
    else:
        end_to_end.run_stages(stages, args.interval)
    return stages[-1].job.result()


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run route, rank and chart together to build live hashtag and mention charts from the feed."""
    stages = end_to_end.build_dashboard_stages(
        _read_feed_stream(spark, args),
        args.folder,
        _create_topics(spark, args),
        subscription_from_args(args),
        _get_topic_routes(args),
        args.dashboard_topic,
        args.top,
        args.every_tick,
    )
    return _run(args, *stages)


def route(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish feed posts that match the subscription to the hashtag and mention topics."""
    job_dir = f"{args.folder}/{end_to_end.ROUTING}"
    job = EnvelopeIngest(
        spark,
        job_dir,
        _create_topics(spark, args),
        subscription_from_args(args),
        _get_topic_routes(args),
    )
    return _run(args, Stage(job, _read_feed_stream(spark, args)))


def rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count hashtags and mentions from their topics and publish JSON leaderboard snapshots."""
    job_dir = f"{args.folder}/{end_to_end.RANKING}"
    topics = _create_topics(spark, args)
    routes = _get_topic_routes(args)
    output_topics = args.dashboard_topic, args.mention_dashboard_topic
    job = SnapshotLeaderboards(
        spark, job_dir, topics, routes, *output_topics, args.top, args.every_tick
    )
    return _run(args, Stage(job, topics.stream(list(routes.values()))))


def chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume the dashboard topic and maintain a table of the current charts."""
    job = ChartSeries(spark, f"{args.folder}/{end_to_end.CHARTING}")
    return _run(
        args, Stage(job, _create_topics(spark, args).stream([args.dashboard_topic]))
    )


def full_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run clean and rank-keyed together to build and print a keyed leaderboard from the feed."""
    stages = end_to_end.build_keyed_stages(
        _read_feed_stream(spark, args),
        args.folder,
        _create_topics(spark, args),
        subscription_from_args(args),
        args.text_topic,
        args.ranking_topic,
        args.top,
    )
    return _run(args, *stages)


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the cleaned full text of matching posts and maintain an audit table."""
    job_dir = f"{args.folder}/{end_to_end.CLEANING}"
    topics = _create_topics(spark, args)
    job = CleanTextIngest(
        spark, job_dir, topics, subscription_from_args(args), args.text_topic
    )
    return _run(args, Stage(job, _read_feed_stream(spark, args)))


def rank_keyed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the text topic's hashtags; print the leaderboard and publish it as keyed records."""
    job_dir = f"{args.folder}/{end_to_end.KEYED_RANKING}"
    topics = _create_topics(spark, args)
    job = KeyedLeaderboard(
        spark,
        job_dir,
        topics,
        args.ranking_topic,
        decode=not args.undecoded,
        k=args.top,
    )
    return _run(args, Stage(job, topics.stream([args.text_topic], tolerate_loss=True)))


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run route and clean together, deduplicating redelivered feed messages."""
    job_dir = f"{args.folder}/ingest"
    topics = _create_topics(spark, args)
    job = UnifiedIngest(
        spark,
        job_dir,
        topics,
        subscription_from_args(args),
        _get_topic_routes(args),
        args.text_topic,
    )
    return _run(args, Stage(job, _read_feed_stream(spark, args)))


def correct(spark: SparkSession, args: Namespace) -> DataFrame:
    """Seed the leaderboards from the archive, then apply post edits and deletes from the feed."""
    job_dir = f"{args.folder}/corrected"
    topics = _create_topics(spark, args)
    job = CorrectedLeaderboards(spark, job_dir, topics, args.dashboard_topic, args.top)
    if not args.peek:
        job.seed(read_table(spark, args.data, "posts"))
    return _run(args, Stage(job, stream_table(spark, args.data, "feed_messages")))


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over totals(kind, token, frequency) after each micro-batch of posts."""
    job = ContinuousSqlQuery(spark, f"{args.folder}/question", args.question)
    return _run(args, Stage(job, stream_table(spark, args.data, "posts")))


def windows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a leaderboard per event-time window, based on post creation time."""
    window_minutes = args.minutes
    slide_minutes = args.slide_minutes or args.minutes
    job = WindowLeaderboards(
        spark,
        f"{args.folder}/windows-{window_minutes}-{slide_minutes}",
        length=timedelta(minutes=window_minutes),
        slide=timedelta(minutes=slide_minutes),
        k=args.top,
        max_lateness=(
            None if args.late_minutes is None else timedelta(minutes=args.late_minutes)
        ),
    )
    return _run(args, Stage(job, stream_table(spark, args.data, "posts")))


def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the other streaming jobs, with a table or topics as the source."""
    job_class, source_table, static_tables = CONSUMER_JOBS[args.job]
    options = (
        {"routes": _get_topic_routes(args)}
        if source_table == "envelope_records"
        else {}
    )
    if not args.from_topics:
        source_df = stream_table(
            spark, args.data, source_table, whole_backlog=job_class is ExpiringTotals
        )
    elif source_table not in TOPIC_LOGS:
        raise SystemExit(f"{args.job} reads the table {source_table}, not topics")
    elif options and (
        unknown_topics := set(args.from_topics) - set(_get_topic_routes(args).values())
    ):
        topic_names = ", ".join(sorted(unknown_topics))
        raise SystemExit(
            f"Say with --hashtag-topic or --mention-topic what to count in: {topic_names}"
        )
    else:
        source_df = _create_topics(spark, args).stream(args.from_topics)
    static_dfs = [read_table(spark, args.data, name) for name in static_tables]
    return _run(
        args,
        Stage(
            job_class(spark, f"{args.folder}/{args.job}", *static_dfs, **options),
            source_df,
        ),
    )
