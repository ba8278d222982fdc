"""Event-time aggregations: tumbling and sliding leaderboards, hourly counts and sessions.

Posts may arrive days late and still belong to their window, so nothing is dropped by default.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import DASHBOARD_SUBSCRIPTION
from tagtide.functions.clock import HOUR, to_micros, utc_hour
from tagtide.functions.tokens import HASHTAGS, TOKENS, TokenRule, classify_token
from tagtide.operators.occurrences import filter_dated_posts, hashtags, occurrences
from tagtide.operators.ranking import LEADERBOARD_SIZE, update_leaderboard, count_by
from tagtide.operators.runs import (
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from tagtide.sources.catalog import SCHEMAS, stream_table
from tagtide.sources.tables import KeyedTable, RollupTable, Table
from tagtide.streaming.job import StreamJob
from tagtide.streaming.leaderboards import LEADERBOARD_SCHEMA
from tagtide.workspace import cached, new_run_folder


def _interval(length: timedelta) -> str:
    return f"{to_micros(length)} microseconds"


class WindowLeaderboards(StreamJob):
    """Maintains the `boards` table: one leaderboard per kind and event-time window on `ts`.

    Windows last `length` and start every `slide`; the default is tumbling windows. Each batch
    rewrites only the leaderboards of the windows it affects. Setting `max_lateness` adds a
    watermark, which bounds the state but drops posts that arrive later than that.
    """

    output_mode = "update"
    fixed_options = ("length", "slide", "rule", "k")
    _BOARD = ("window_start", "kind")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = HOUR,
        slide: timedelta | None = None,
        rule: TokenRule = TOKENS,
        k: int = LEADERBOARD_SIZE,
        max_lateness: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide or length
        self.rule = rule
        self.k = k
        self.max_lateness = max_lateness
        # A leaderboard never shrinks, so upserting by rank overwrites all of its rows.
        self.boards = KeyedTable(
            spark,
            f"{folder}/boards",
            f"window_start timestamp, kind string, {LEADERBOARD_SCHEMA}",
            keys=[*self._BOARD, "rank"],
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        posts_df = filter_dated_posts(source_df)
        if self.max_lateness is not None:
            posts_df = posts_df.withWatermark("ts", _interval(self.max_lateness))
        window = F.window("ts", _interval(self.length), _interval(self.slide))
        counts_df = count_by(occurrences(posts_df, self.rule, "ts"), window, "token")
        return counts_df.select(
            F.col("window.start").alias("window_start"),
            classify_token("token").alias("kind"),
            "token",
            "frequency",
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        batch_keys_df = batch_df.select(*self._BOARD).distinct()
        existing_df = self.boards.read().join(
            batch_keys_df, list(self._BOARD), "left_semi"
        )
        self.boards.upsert(
            update_leaderboard(existing_df, batch_df, per=self._BOARD, k=self.k), label
        )

    def result(self) -> DataFrame:
        """Return the leaderboards for all windows."""
        return self.boards.read()


class ClosedHourCounts(StreamJob):
    """Maintains the `counts` table: hourly hashtag counts, split into on-time and late arrivals.

    A window closes `grace` after the hour ends, and later posts are also written to `late_posts`.
    Lateness is based on each post's `received_at` rather than a watermark, so a replay produces
    the same result as the live run.
    """

    fixed_options = ("grace",)

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, folder)
        self.grace = grace
        self.late_posts = Table(spark, f"{folder}/late_posts", SCHEMAS["posts"])
        self.counts = RollupTable(
            spark,
            f"{folder}/counts",
            "window_start timestamp, token string, on_time bigint, late bigint",
            folds={"on_time": F.sum, "late": F.sum},
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        hourly_df = filter_dated_posts(source_df).withColumn(
            "window_start", utc_hour("ts")
        )
        elapsed_micros = F.unix_micros("received_at") - F.unix_micros("window_start")
        return hourly_df.withColumn(
            "is_late", elapsed_micros > to_micros(HOUR + self.grace)
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        is_late = F.col("is_late")
        self.late_posts.append(batch_df.filter(is_late), label)
        counts_df = (
            hashtags(batch_df, "window_start", "is_late")
            .groupBy("window_start", "token")
            .agg(
                F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late")
            )
        )
        self.counts.append(counts_df, label)

    def result(self) -> DataFrame:
        """Return the `on_time` and `late` occurrence counts per hour and hashtag."""
        return self.counts.read()


class HashtagSessions(StreamJob):
    """Maintains the `sessions` table: per-hashtag sessions, split by inactivity longer than `gap`.

    Spark's session windows either need a watermark, which drops late posts, or re-emit every
    session in each batch. Instead, each batch is merged with only the stored sessions it could
    affect, and superseded sessions are deleted in the same commit.
    """

    fixed_options = ("gap",)

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = gap
        # Including `last_seen` in the key enables predicate pushdown, which skips old sessions.
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", SESSION_SCHEMA, ["token", "last_seen"]
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        return hashtags(filter_dated_posts(source_df), "ts")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(
            build_partial_sessions(batch_df, "ts", self.gap)
        ) as new_sessions_df:
            cutoff = F.timestamp_micros(
                F.unix_micros(F.min("first_seen")) - to_micros(self.gap)
            )
            candidates_df = (
                self.sessions.read()
                .filter(F.col("last_seen") >= new_sessions_df.select(cutoff).scalar())
                .join(
                    new_sessions_df.groupBy("token").agg(cutoff.alias("reach")), "token"
                )
                .filter(F.col("last_seen") >= F.col("reach"))
                .drop("reach")
            )
            merged_df = merge_sessions(
                candidates_df.unionByName(new_sessions_df), self.gap
            )
            superseded_df = candidates_df.join(
                merged_df, self.sessions.keys, "left_anti"
            )
            self.sessions.upsert(merged_df, label, delete=superseded_df)

    def result(self) -> DataFrame:
        """Return all sessions, including those that are still open."""
        return self.sessions.read()


def stream_tumbling_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the post archive and return the top ten hashtags and mentions per event-time hour."""
    job = WindowLeaderboards(spark, new_run_folder(spark, "hourly_leaderboards"))
    return job.catch_up(stream_table(spark, data_dir, "posts")).result()


def stream_sliding_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription's top ten hashtags per one-hour window, sliding every ten minutes."""
    folder = new_run_folder(spark, "sliding_leaderboard")
    job = WindowLeaderboards(spark, folder, slide=timedelta(minutes=10), rule=HASHTAGS)
    posts_df = stream_table(spark, data_dir, "posts").filter(
        DASHBOARD_SUBSCRIPTION.matches()
    )
    return job.catch_up(posts_df).result().drop("kind")


def stream_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly on-time and late hashtag counts, using a ten-minute grace period."""
    job = ClosedHourCounts(spark, new_run_folder(spark, "closed_hours"))
    return job.catch_up(stream_table(spark, data_dir, "posts")).result()


def stream_hashtag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's sessions, separated by more than 30 minutes of inactivity."""
    job = HashtagSessions(spark, new_run_folder(spark, "hashtag_sessions"))
    return job.catch_up(stream_table(spark, data_dir, "posts")).result()
