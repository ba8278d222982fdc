"""End-to-end pipelines from the raw feed to a leaderboard.

The stages are separate queries connected only by topics. Each has its own checkpoint, so it can
be stopped, restarted or moved to another cluster independently.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.defaults import (
    DASHBOARD_SUBSCRIPTION,
    DASHBOARD_TOPIC,
    FULL_TEXT_SUBSCRIPTION,
    RANKING_TOPIC,
    TEXT_TOPIC,
)
from tagtide.operators.matching import Subscription
from tagtide.operators.occurrences import ENVELOPE_TOPICS
from tagtide.operators.ranking import LEADERBOARD_SIZE
from tagtide.sources.catalog import stream_table
from tagtide.sources.topics import FileTopics, Topics
from tagtide.streaming.ingest import CleanTextIngest, EnvelopeIngest
from tagtide.streaming.job import StreamJob
from tagtide.streaming.leaderboards import (
    KeyedLeaderboard,
    SnapshotLeaderboards,
    read_latest_keyed_leaderboard,
)
from tagtide.streaming.serving import ChartSeries
from tagtide.workspace import new_run_folder

# Each stage uses the same subfolder whether it runs standalone or as part of a pipeline.
ROUTING = "routing"
RANKING = "ranking"
CHARTING = "charting"
CLEANING = "cleaning"
KEYED_RANKING = "keyed_ranking"


class Stage(NamedTuple):
    """A job and its source stream."""

    job: StreamJob
    source: DataFrame


def catch_up(stages: Sequence[Stage]) -> None:
    """Process all available input by running the stages sequentially."""
    for job, source in stages:
        job.catch_up(source)


@contextmanager
def running(stages: Sequence[Stage], interval: str) -> Iterator[list[StreamingQuery]]:
    """Run all stages concurrently, triggering every `interval`, and stop them on exit."""
    with ExitStack() as cleanup:
        queries = []
        for job, source in stages:
            queries.append(job.start(source, interval))
            cleanup.callback(queries[-1].stop)
        yield queries


def run_stages(stages: Sequence[Stage], interval: str) -> None:
    """Run all stages until any query in the session terminates; if it failed, raise its error."""
    streams = stages[0].job.spark.streams
    streams.resetTerminated()
    with running(stages, interval):
        streams.awaitAnyTermination()


def build_dashboard_stages(
    feed: DataFrame,
    folder: str,
    topics: Topics,
    subscription: Subscription = DASHBOARD_SUBSCRIPTION,
    routes: Mapping[str, str] = ENVELOPE_TOPICS,
    dashboard_topic: str = DASHBOARD_TOPIC,
    k: int = LEADERBOARD_SIZE,
    every_tick: bool = False,
) -> list[Stage]:
    """Build the routing, ranking and charting stages for the hashtag and mention charts."""
    spark = feed.sparkSession
    routing = EnvelopeIngest(spark, f"{folder}/{ROUTING}", topics, subscription, routes)
    ranking = SnapshotLeaderboards(
        spark,
        f"{folder}/{RANKING}",
        topics,
        routes,
        dashboard_topic,
        k=k,
        every_tick=every_tick,
    )
    return [
        Stage(routing, feed),
        Stage(ranking, topics.stream(list(routes.values()))),
        Stage(
            ChartSeries(spark, f"{folder}/{CHARTING}"), topics.stream([dashboard_topic])
        ),
    ]


def build_keyed_stages(
    feed: DataFrame,
    folder: str,
    topics: Topics,
    subscription: Subscription = FULL_TEXT_SUBSCRIPTION,
    text_topic: str = TEXT_TOPIC,
    ranking_topic: str = RANKING_TOPIC,
    k: int = LEADERBOARD_SIZE,
) -> list[Stage]:
    """Build the full-text ingest and keyed ranking stages that publish and print the top `k`."""
    spark = feed.sparkSession
    cleaning = CleanTextIngest(
        spark, f"{folder}/{CLEANING}", topics, subscription, text_topic
    )
    ranking = KeyedLeaderboard(
        spark, f"{folder}/{KEYED_RANKING}", topics, ranking_topic, k=k
    )
    return [
        Stage(cleaning, feed),
        Stage(ranking, topics.stream([text_topic], tolerate_loss=True)),
    ]


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw feed through routing, ranking and charting, and return both dashboard charts."""
    folder = new_run_folder(spark, "dashboard")
    feed = stream_table(spark, data_dir, "feed_messages")
    stages = build_dashboard_stages(feed, folder, FileTopics(spark, f"{folder}/topics"))
    catch_up(stages)
    return stages[-1].job.result().select("kind", "labels", "counts")


def feed_to_keyed_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw feed through full-text ingest and ranking, and return the latest top 10."""
    folder = new_run_folder(spark, "keyed_ranking")
    topics = FileTopics(spark, f"{folder}/topics")
    catch_up(
        build_keyed_stages(
            stream_table(spark, data_dir, "feed_messages"), folder, topics
        )
    )
    return read_latest_keyed_leaderboard(topics)
