"""Totals and leaderboards that apply post edits and deletions, so counts can also decrease."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import DASHBOARD_TOPIC
from tagtide.functions.json_values import integer_at, string_at
from tagtide.functions.tokens import TOKEN_PREFIXES, TOKENS, classify_token
from tagtide.operators.joins import lookup_join
from tagtide.operators.projection import with_computed, with_parsed_payload
from tagtide.operators.ranking import LEADERBOARD_SIZE, top_k
from tagtide.sources.catalog import SCHEMAS, read_table, stream_table
from tagtide.sources.tables import KeyedTable, Table
from tagtide.sources.topics import FileTopics, Topics
from tagtide.streaming.job import StreamJob
from tagtide.streaming.leaderboards import LEADERBOARD_SCHEMA, publish_snapshots
from tagtide.streaming.totals import TOTALS_SCHEMA
from tagtide.workspace import cached, new_run_folder

_SEED = "seed"

# Field order determines which version of a post takes precedence. Archived versions have a null
# message id, which sorts below every other id.
_VERSION_SCHEMA = "struct<gone boolean, received_at timestamp, message_id bigint, tokens array<string>>"


def _build_post_version(
    post_id: str, is_deleted: bool, message_id: Column, text: Column
) -> Column:
    fields = F.struct(F.lit(is_deleted), "received_at", message_id, TOKENS.find(text))
    return F.struct(
        F.col(post_id).alias("post_id"), fields.cast(_VERSION_SCHEMA).alias("version")
    )


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("post_id").agg(F.max("version").alias("version"))


def _token_deltas(posts: DataFrame, version_col: str, sign: Column | int) -> DataFrame:
    frequency = F.lit(sign).cast("long").alias("frequency")
    return posts.select(F.explode(f"{version_col}.tokens").alias("token"), frequency)


def _sum_token_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))
    return totals.withColumn("kind", classify_token("token"))


class CorrectedLeaderboards(StreamJob):
    """Counts tokens in the latest version of each non-deleted post and publishes leaderboards.

    A deletion is a tombstone that supersedes all other versions, including ones that arrive later.
    Each batch upserts only the changed posts and totals. Looking them up scans the stored tables
    but does not shuffle them. Since counts can decrease, leaderboards are ranked from all totals.
    Messages that are neither posts nor deletions go to the dead-letter table `set_aside`.
    """

    streams_through = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        dashboard_topic: str = DASHBOARD_TOPIC,
        k: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.outputs = dict.fromkeys(TOKEN_PREFIXES, dashboard_topic)
        self.k = k
        self.totals = KeyedTable(spark, f"{folder}/totals", TOTALS_SCHEMA, ["token"])
        self.boards = Table(
            spark, f"{folder}/boards", f"kind string, {LEADERBOARD_SCHEMA}"
        )
        self.set_aside = Table(spark, f"{folder}/set_aside", SCHEMAS["feed_messages"])
        self._posts = KeyedTable(
            spark,
            f"{folder}/posts",
            f"post_id bigint, version {_VERSION_SCHEMA}",
            ["post_id"],
        )

    def seed(self, posts: DataFrame) -> Self:
        """Initialize state from each archived post's latest delivery, unless already seeded."""
        if self.totals.last_commit() is None:
            archived = _build_post_version("post_id", False, F.lit(None), F.col("text"))
            self._posts.upsert(
                _latest(posts.select(F.inline(F.array(archived)))), _SEED
            )
            self.totals.upsert(
                _sum_token_counts(_token_deltas(self._posts.read(), "version", 1)),
                _SEED,
            )
        return self

    def plan(self, source: DataFrame) -> DataFrame:
        document = F.col("document")
        message_id = F.col("message_id")
        text = F.col("text")
        parsed = with_computed(
            with_parsed_payload(source),
            post_id=integer_at(document, "post_id"),
            text=string_at(document, "text"),
            deleted_id=integer_at(document, "delete.post_id"),
        )
        versions = F.array(
            F.when(
                text.isNotNull(),
                _build_post_version("post_id", False, message_id, text),
            ),
            _build_post_version("deleted_id", True, message_id, F.lit("")),
        )
        parsed = parsed.withColumn(
            "versions", F.filter(versions, lambda v: v.post_id.isNotNull())
        )
        payload = F.when(F.size("versions") == 0, F.col("payload")).alias("payload")
        return parsed.select("message_id", "received_at", payload, "versions")

    def write_batch(self, rows: DataFrame, label: str) -> None:
        self.set_aside.append(rows.filter(F.size("versions") == 0), label)
        with cached(_latest(rows.select(F.inline("versions")))) as updates:
            stored = (
                self._posts.read()
                .join(updates, "post_id", "left_semi")
                .toDF("post_id", "old")
            )
            is_newer = F.col("old").isNull() | (F.col("version") > F.col("old"))
            with cached(
                stored.join(updates, "post_id", "right").filter(is_newer)
            ) as changed:
                # Write the totals first, because their deltas depend on the previous post versions.
                self._apply(changed, label)
                self._posts.upsert(changed, label)
        self.boards.replace(
            top_k(self.totals.read(), ["kind"], self.k), self._board_label(label)
        )
        publish_snapshots(self.topics, self.boards.read(), self.outputs, label)

    def _apply(self, changed: DataFrame, label: str) -> None:
        versions = changed.unpivot([], ["version", "old"], "side", "version")
        deltas = _token_deltas(
            versions, "version", F.when(F.col("side") == "old", -1).otherwise(1)
        )
        with cached(
            _sum_token_counts(deltas).filter(F.col("frequency") != 0)
        ) as net_deltas:
            old_totals = self.totals.read().join(net_deltas, "token", "left_semi")
            new_totals = _sum_token_counts(old_totals.unionByName(net_deltas))
            self.totals.upsert(new_totals, label, delete=F.col("frequency") <= 0)

    def _board_label(self, label: str) -> str:
        """Suffix the batch label with the leaderboard size, which may change after a restart."""
        return f"{label}-top{self.k}"

    def result(self) -> DataFrame:
        """Return every counted token's `frequency`, and its `rank` if it is on a leaderboard."""
        totals = self.totals.read()
        last_commit = self.totals.last_commit()
        # Stored leaderboards are stale before the first batch and while a batch is partly written.
        is_current = last_commit and self.boards.labels() == [
            self._board_label(last_commit.label)
        ]
        leaderboards = (
            self.boards.read() if is_current else top_k(totals, ["kind"], self.k)
        )
        ranks = leaderboards.select("token", "rank")
        return lookup_join(totals, ranks, ["token"], "left").select(
            *totals.columns, "rank"
        )


def stream_corrected_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive totals and top-10 ranks after applying the feed's posts, edits and deletes."""
    folder = new_run_folder(spark, "corrected_leaderboards")
    job = CorrectedLeaderboards(spark, folder, FileTopics(spark, f"{folder}/topics"))
    job.seed(read_table(spark, data_dir, "posts"))
    return job.catch_up(stream_table(spark, data_dir, "feed_messages")).result()
