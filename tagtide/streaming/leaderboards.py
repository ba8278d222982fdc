"""All-time leaderboards published after every micro-batch.

Spark's state store holds the totals and emits only those updated by a batch. The new leaderboard
is computed from these updates and the previous leaderboard, so the cost of a batch does not
depend on the total number of distinct tokens.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import DASHBOARD_TOPIC, RANKING_TOPIC
from tagtide.functions.tokens import HASHTAG, MENTION
from tagtide.operators.occurrences import (
    ENVELOPE_TOPICS,
    envelope_tokens,
    literal_hashtags,
)
from tagtide.operators.ranking import (
    LEADERBOARD_SIZE,
    update_leaderboard,
    count_by,
    top_k,
)
from tagtide.operators.snapshots import pack_snapshots, explode_snapshots
from tagtide.sources.catalog import stream_table
from tagtide.sources.tables import Table
from tagtide.sources.topics import FileTopics, Topics, as_records
from tagtide.streaming.job import StreamJob, batch_label
from tagtide.workspace import new_run_folder

LEADERBOARD_SCHEMA = "rank bigint, token string, frequency bigint"


def publish_snapshots(
    topics: Topics,
    leaderboards_df: DataFrame,
    topic_by_kind: Mapping[str, str],
    label: str,
) -> None:
    """Publish each kind's leaderboard, if any, to its output topic as one JSON snapshot."""
    # The leaderboards have at most 2 * k rows, so coalesce to one partition to avoid a shuffle.
    snapshots_df = pack_snapshots(leaderboards_df.coalesce(1), ["kind"])
    for topic in dict.fromkeys(topic_by_kind.values()):
        kinds = [
            kind
            for kind, output_topic in topic_by_kind.items()
            if output_topic == topic
        ]
        records_df = as_records(
            snapshots_df.filter(F.col("kind").isin(kinds)), F.col("snapshot")
        )
        topics.publish(topic, records_df, label, ordered=True)


class SnapshotLeaderboards(StreamJob):
    """Counts tokens in the envelope topics and publishes one JSON leaderboard snapshot per kind.

    Hashtags and mentions both go to `dashboard_topic`, unless `mention_topic` is set.

    With `every_tick`, snapshots are also published on triggers with no input, so a dashboard can
    distinguish an idle feed from a failed job. These heartbeats are part of the counting query
    and stop when it does.
    """

    output_mode = "update"
    fixed_options = ("routes", "k", "every_tick")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        routes: Mapping[str, str] = ENVELOPE_TOPICS,
        dashboard_topic: str = DASHBOARD_TOPIC,
        mention_topic: str | None = None,
        k: int = LEADERBOARD_SIZE,
        every_tick: bool = False,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.routes = dict(routes)
        self.outputs = {
            HASHTAG: dashboard_topic,
            MENTION: mention_topic or dashboard_topic,
        }
        self.k = k
        self.every_tick = every_tick
        self.boards = Table(
            spark, f"{folder}/boards", f"kind string, {LEADERBOARD_SCHEMA}"
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        if self.every_tick:
            # Spark skips triggers with no input, so add a heartbeat row with no topic to each.
            rate_df = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
            heartbeat_df = rate_df.select(F.col("value").alias("offset_no"))
            source_df = source_df.unionByName(heartbeat_df, allowMissingColumns=True)
        return count_by(envelope_tokens(source_df, topics=self.routes), "kind", "token")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        updated_df = update_leaderboard(
            self.boards.read(), batch_df, per=["kind"], k=self.k
        )
        self.boards.replace(updated_df, label)
        publish_snapshots(self.topics, self.boards.read(), self.outputs, label)

    def result(self) -> DataFrame:
        """Return the leaderboards as of the latest batch."""
        return self.boards.read()


class KeyedLeaderboard(StreamJob):
    """Counts hashtags in a text topic and publishes the leaderboard as one keyed record per token.

    If `decode` is false, values are treated as plain text, including quotes and escapes. If
    `console` is true, each leaderboard is also printed.
    """

    output_mode = "update"
    fixed_options = ("decode", "k")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        topic: str = RANKING_TOPIC,
        decode: bool = True,
        console: bool = True,
        k: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.topic = topic
        self.decode = decode
        self.console = console
        self.k = k
        self.board = Table(spark, f"{folder}/board", LEADERBOARD_SCHEMA)

    def plan(self, source_df: DataFrame) -> DataFrame:
        return count_by(literal_hashtags(source_df, decode=self.decode), "token")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.board.replace(
            update_leaderboard(self.board.read(), batch_df, k=self.k), label
        )
        leaderboard_df = self.board.read().orderBy("rank").limit(self.k)
        records_df = as_records(
            leaderboard_df, value=F.col("frequency"), key=F.col("token")
        )
        self.topics.publish(self.topic, records_df, label, ordered=True)
        if self.console:
            print(f"Batch {label}")
            leaderboard_df.show(self.k, truncate=False)

    def result(self) -> DataFrame:
        """Return the leaderboard as of the latest batch."""
        return self.board.read()


def read_latest_keyed_leaderboard(
    topics: FileTopics, topic: str = RANKING_TOPIC, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Read the latest `KeyedLeaderboard` output as `rank`, `token` and `frequency` columns."""
    entries_df = topics.last_batch(topic).select(
        F.col("record_key").cast("string").alias("token"),
        F.col("record_value").cast("string").cast("long").alias("frequency"),
    )
    return top_k(entries_df, k=k)


def stream_snapshot_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the envelope topics and return the last published hashtag and mention snapshots."""
    folder = new_run_folder(spark, "snapshot_leaderboards")
    topics = FileTopics(spark, f"{folder}/topics")
    job = SnapshotLeaderboards(spark, folder, topics)
    job.catch_up(stream_table(spark, data_dir, "envelope_records"))
    return explode_snapshots(
        topics.last_batch(DASHBOARD_TOPIC), F.col("record_value").cast("string")
    )


def stream_keyed_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text topic without decoding and return the last published keyed top ten."""
    folder = new_run_folder(spark, "keyed_leaderboard")
    topics = FileTopics(spark, f"{folder}/topics")
    job = KeyedLeaderboard(spark, folder, topics, decode=False)
    job.catch_up(stream_table(spark, data_dir, "text_records", tolerate_loss=True))
    return read_latest_keyed_leaderboard(topics).select(
        "rank",
        F.col("token").alias("record_key"),
        F.col("frequency").cast("string").alias("record_value"),
    )


def _run_until_idle(
    job: SnapshotLeaderboards, source_df: DataFrame, num_batches: int
) -> list[str]:
    """Run a job until it has published `num_batches` idle batches, and return their labels."""
    # A batch interrupted by the previous stop is retried, but may already have been published.
    published_labels = set(job.topics.labels(DASHBOARD_TOPIC))
    idle_labels = []
    query = job.start(source_df, "1 second")
    try:
        while len(idle_labels) < num_batches and not query.awaitTermination(0.05):
            idle_progress = [
                p for p in query.recentProgress if not p.sources[0].numInputRows
            ]
            labels = (batch_label(query.id, p.batchId) for p in idle_progress)
            idle_labels = [label for label in labels if label not in published_labels]
    finally:
        query.stop()
    return idle_labels[:num_batches]


def stream_idle_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots from the first two idle triggers, both before and after a restart."""
    folder = new_run_folder(spark, "idle_snapshots")
    topics = FileTopics(spark, f"{folder}/topics")
    batch_dfs = []
    for run_no in (1, 2):
        job = SnapshotLeaderboards(spark, folder, topics, every_tick=True)
        labels = _run_until_idle(
            job, stream_table(spark, data_dir, "envelope_records"), 2
        )
        for tick_no, label in enumerate(labels, 1):
            id_exprs = f"{run_no}L AS run_no", f"{tick_no}L AS tick_no"
            batch_dfs.append(
                topics.batch(DASHBOARD_TOPIC, label).selectExpr(
                    *id_exprs, "record_value"
                )
            )
    snapshot = F.col("record_value").cast("string")
    return explode_snapshots(
        reduce(DataFrame.union, batch_dfs), snapshot, "run_no", "tick_no"
    )
