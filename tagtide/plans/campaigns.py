"""Detect coordinated hashtag campaigns: many accounts posting the same text within minutes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import to_micros, period_index
from tagtide.functions.tokens import HASHTAGS
from tagtide.operators.joins import lookup_join
from tagtide.operators.occurrences import deduplicate_posts
from tagtide.operators.ranking import top_k
from tagtide.sources.catalog import read_table
from tagtide.workspace import write_scratch_table


def _fingerprint_original_posts(posts: DataFrame) -> DataFrame:
    """Return the `tags` and a text hash (`wording`) for each original post with hashtags.

    Links and extra spaces are removed before hashing, since copies often differ in those.
    """
    deduplicated = deduplicate_posts(posts, "retweeted_id", "ts", "user_id", "text")
    originals = (
        deduplicated.filter(F.col("retweeted_id").isNull())
        .drop("retweeted_id")
        .dropna()
    )
    words = F.regexp_extract_all("text", F.lit("(?<![^ ])(?!https?://)[^ ]+"), 0)
    return originals.filter(F.col("text").contains("#")).select(
        "ts",
        "user_id",
        F.unhex(F.sha2(F.array_join(words, " "), 256)).alias("wording"),
        F.array_distinct(HASHTAGS.find("text")).alias("tags"),
    )


def _find_coordinated_bursts(
    posts: DataFrame, window: timedelta, min_accounts: int
) -> DataFrame:
    """Return the intervals of coordinated posting (`surges`) per `wording` and `period`.

    Periods are as long as the sliding `window`, so a window crosses only one period boundary. The
    `min_accounts` accounts posting closest to that boundary on each side are enough to tell whether
    it meets the threshold. This bounds the events collected per boundary, however often a text is
    posted.
    """
    period = F.col("period")
    window_micros = to_micros(window)
    boundary_sides = F.array(
        F.struct(
            period.alias("border"), F.lit(1).alias("side"), F.min("ts").alias("ts")
        ),
        F.struct(
            (period + 1).alias("border"),
            F.lit(-1).alias("side"),
            F.max("ts").alias("ts"),
        ),
    )
    events = (
        posts.groupBy("wording", "period", "user_id")
        .agg(boundary_sides.alias("sides"))
        .select("wording", "user_id", F.inline("sides"))
        .withColumn("time", F.unix_micros("ts"))
    )
    proximity = -F.col("side") * F.col("time")
    nearest = top_k(
        events, ["wording", "border", "side"], min_accounts, [proximity, "user_id"]
    )
    boundaries = nearest.groupBy("wording", "border").agg(
        F.collect_list(F.struct("time", "user_id")).alias("marks")
    )

    def has_min_accounts(start: Column) -> Column:
        in_window = F.filter(
            "marks", lambda event: event.time.between(start, start + window_micros)
        )
        return F.size(F.array_distinct(in_window.user_id)) >= min_accounts

    # The earliest qualifying window ends on an event and the latest starts on one. A boundary's
    # qualifying windows form a contiguous interval, as each can be shifted to touch the boundary.
    burst_start = (
        F.array_min(
            F.filter("marks.time", lambda end: has_min_accounts(end - window_micros))
        )
        - window_micros
    )
    burst_end = F.array_max(F.filter("marks.time", has_min_accounts)) + window_micros
    return (
        boundaries.filter(F.size("marks") >= min_accounts)
        .withColumn(
            "surge", F.struct(burst_start.alias("first"), burst_end.alias("last"))
        )
        .filter(F.col("surge.last").isNotNull())
        .withColumn("period", F.explode(F.array(F.col("border") - 1, "border")))
        .groupBy("wording", "period")
        .agg(F.collect_list("surge").alias("surges"))
    )


def find_coordinated_hashtags(
    posts: DataFrame, window: timedelta = timedelta(minutes=10), min_accounts: int = 5
) -> DataFrame:
    """Summarize coordinated posts and their share of the total for each hashtag that has any.

    An original post is coordinated if it falls within a sliding `window` (bounds inclusive) in
    which at least `min_accounts` accounts post the same normalized text. Posts are deduplicated,
    keeping the first delivery.
    """
    fingerprints = write_scratch_table(_fingerprint_original_posts(posts))
    fingerprints = fingerprints.withColumn("period", period_index("ts", window))
    ts_micros = F.unix_micros("ts")
    with_bursts = lookup_join(
        fingerprints,
        _find_coordinated_bursts(fingerprints, window, min_accounts),
        ["wording", "period"],
        "left",
    )
    in_burst = F.exists(
        "surges", lambda burst: ts_micros.between(burst.first, burst.last)
    )
    coordinated_post = F.when(in_burst, F.struct("ts", "user_id", "wording")).alias(
        "pushed"
    )
    counts = (
        with_bursts.select(F.explode("tags").alias("token"), coordinated_post)
        .groupBy("token")
        .agg(
            F.count("*").alias("post_count"),
            F.count("pushed").alias("coordinated_posts"),
            F.count_distinct("pushed.user_id").alias("accounts"),
            F.count_distinct("pushed.wording").alias("wordings"),
            F.min("pushed.ts").alias("first_seen"),
            F.max("pushed.ts").alias("last_seen"),
        )
    )
    share = F.col("coordinated_posts") / F.col("post_count")
    return counts.filter(F.col("coordinated_posts") > 0).withColumn(
        "coordinated_share", share
    )


def coordinated_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtags that five or more accounts post with the same text within ten minutes."""
    return find_coordinated_hashtags(read_table(spark, data_dir, "campaign_posts"))
