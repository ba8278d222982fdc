"""Early repost metrics, computed by joining reposts to originals regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import HOUR, to_micros, period_index
from tagtide.operators.joins import LookupTable, lookup_join
from tagtide.operators.occurrences import filter_dated_posts
from tagtide.sources.catalog import stream_table
from tagtide.sources.tables import KeyedTable, Table
from tagtide.streaming.job import StreamJob
from tagtide.workspace import cached, new_run_folder

_REPOST_SCHEMA = "post_id bigint, repost_id bigint, user_id bigint, time bigint"
_SEEN_SCHEMA = f"{_REPOST_SCHEMA}, period bigint"


class EarlyReposts(StreamJob):
    """Maintains the `originals` table: repost metrics for the `within` interval after each post.

    A stream-stream join would have unbounded state, because late data must not be dropped, and
    would suffer from skew, as all reposts of a viral post go to one task. Instead, past posts are
    stored in a narrow table, and each batch reads only the periods and posts it affects.
    """

    fixed_options = ("within",)

    def __init__(self, spark: SparkSession, folder: str, within: timedelta = HOUR):
        super().__init__(spark, folder)
        self.within = within
        self._seen = Table(spark, f"{folder}/seen", _SEEN_SCHEMA, compact=True)
        self._matches = Table(spark, f"{folder}/matches", _REPOST_SCHEMA, compact=True)
        self.originals = KeyedTable(
            spark,
            f"{folder}/originals",
            "post_id bigint, reposts bigint, reposters bigint, first_repost_at timestamp",
            keys=["post_id"],
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        """Key each post by its original's ID; `repost_id` is null for the original itself."""
        return filter_dated_posts(source_df).select(
            F.coalesce("retweeted_id", "post_id").alias("post_id"),
            F.when(F.col("retweeted_id").isNotNull(), F.col("post_id")).alias(
                "repost_id"
            ),
            "user_id",
            F.unix_micros("ts").alias("time"),
            period_index("ts", self.within).alias("period"),
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df), cached(self._new_matches(batch_df)) as matches_df:
            self._seen.append(batch_df, label)
            self._matches.append(matches_df, label)
            changed_ids = LookupTable(
                matches_df.select("post_id").distinct(),
                low=F.min("post_id"),
                high=F.max("post_id"),
            )
        # IDs increase over time, so this range filter lets Parquet statistics skip most history.
        in_range = F.col("post_id").between(
            changed_ids.metrics["low"], changed_ids.metrics["high"]
        )
        reposts_df = changed_ids.join(
            self._matches.read().filter(in_range), ["post_id"], "left_semi"
        )
        summary_df = reposts_df.groupBy("post_id").agg(
            F.count_distinct("repost_id").alias("reposts"),
            F.count_distinct("user_id").alias("reposters"),
            F.timestamp_micros(F.min("time")).alias("first_repost_at"),
        )
        self.originals.upsert(summary_df, label)

    def result(self) -> DataFrame:
        """Return each matched original with its `reposts`, `reposters` and `first_repost_at`."""
        return self.originals.read()

    def _new_matches(self, batch_df: DataFrame) -> DataFrame:
        """Return the matches where the repost or the original arrived in this batch."""
        keys_df = batch_df.select("post_id", "period").distinct()
        # The number of collected periods is bounded by the time range, not by the post count.
        batch_keys = LookupTable(keys_df, periods=F.collect_set("period"))
        periods = {
            period + step
            for period in batch_keys.metrics["periods"]
            for step in (-1, 0, 1)
        }
        history_df = self._seen.read().filter(F.col("period").isin(periods))
        posts_df = (
            batch_keys.join(history_df, ["post_id"], "left_semi")
            .withColumn("is_new", F.lit(False))
            .unionByName(batch_df.withColumn("is_new", F.lit(True)))
        )

        # Duplicates of an original may have different timestamps. Those in the same period merge
        # into one interval extending into the next period, so a repost joins to only a few rows.
        is_original = F.col("repost_id").isNull()
        originals_df = posts_df.filter(is_original).withColumnRenamed(
            "is_new", "opened_now"
        )
        intervals_df = originals_df.groupBy("post_id", "period", "opened_now").agg(
            F.min("time").alias("opens"),
            (F.max("time") + to_micros(self.within)).alias("closes"),
        )
        binned_df = intervals_df.withColumn(
            "period", F.explode(F.array("period", F.col("period") + 1))
        )
        matches_df = lookup_join(
            posts_df.filter(~is_original), binned_df, ["post_id", "period"]
        ).filter(
            F.col("time").between(F.col("opens"), F.col("closes"))
            & (F.col("is_new") | F.col("opened_now"))
        )
        return matches_df.select("post_id", "repost_id", "user_id", "time").distinct()


def stream_early_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts reposted within their first hour, with repost and distinct user counts."""
    job = EarlyReposts(spark, new_run_folder(spark, "early_reposts"))
    return job.catch_up(stream_table(spark, data_dir, "posts")).result()
