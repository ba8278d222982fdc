"""Hashtag trends over time.

Occurrences are aggregated by hour before window functions run, so a window partition holds one
row per hour regardless of the hashtag's popularity.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import HOUR, period_index, start_of_period, utc_hour
from tagtide.operators.occurrences import filter_dated_posts, hashtags
from tagtide.operators.ranking import LEADERBOARD_SIZE, count_by, top_k
from tagtide.sources.catalog import read_table
from tagtide.workspace import materialize


def rank_by_growth(
    posts: DataFrame, baseline_hours: int = 24, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank each hour's hashtags by `growth` relative to their trailing hourly average.

    Add-one smoothing is applied to each baseline hour so that a first occurrence does not rank top.
    """
    hourly_counts = count_by(
        hashtags(filter_dated_posts(posts), period_index("ts", HOUR).alias("hour")),
        "hour",
        "token",
    )
    baseline_window = (
        Window.partitionBy("token").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    with_baseline = hourly_counts.select(
        start_of_period(F.col("hour"), HOUR).alias("hour_start"),
        "token",
        "frequency",
        F.coalesce(F.sum("frequency").over(baseline_window), F.lit(0)).alias(
            "baseline"
        ),
    )
    growth = baseline_hours * F.col("frequency") / (F.col("baseline") + baseline_hours)
    trending = with_baseline.withColumn("growth", growth).filter(F.col("growth") > 1)
    return top_k(trending, ["hour_start"], k, by=["growth", "token"])


def profile_lifecycles(posts: DataFrame) -> DataFrame:
    """Return each hashtag's first post, median timestamp, peak hour and last occurrence.

    The median is exact. It is computed by locating its hour, then its timestamp within that hour.
    """
    occurrences = hashtags(filter_dated_posts(posts), "ts", "post_id")
    timestamp_counts = materialize(
        occurrences.groupBy("token", "ts")
        .agg(F.count("*").alias("uses"), F.min("post_id").alias("post_id"))
        .withColumn("hour", utc_hour("ts"))
    )
    hourly_stats = timestamp_counts.groupBy("token", "hour").agg(
        F.sum("uses").alias("uses"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.min_by("post_id", "ts").alias("first_post_id"),
    )
    token_window = Window.partitionBy("token")
    preceding_count = F.sum("uses").over(token_window.orderBy("hour")) - F.col("uses")
    median_rank = F.shiftright(F.sum("uses").over(token_window) + 1, 1)
    median_rank_in_hour = F.col("to_go")
    is_median_hour = median_rank_in_hour.between(1, F.col("uses"))
    profiles = (
        hourly_stats.withColumn("to_go", median_rank - preceding_count)
        .groupBy("token")
        .agg(
            F.sum("uses").alias("frequency"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min_by("first_post_id", "hour").alias("first_post_id"),
            F.count("*").alias("active_hours"),
            F.min(F.struct(-F.col("uses"), "hour")).hour.alias("peak_hour"),
            F.max("uses").alias("peak_frequency"),
            F.max(F.when(is_median_hour, F.col("hour"))).alias("hour"),
            F.max(F.when(is_median_hour, median_rank_in_hour)).alias("to_go"),
        )
    )

    running_total = F.sum("uses").over(
        Window.partitionBy("token", "hour").orderBy("ts")
    )
    median_hour_rows = timestamp_counts.join(profiles, ["token", "hour"]).withColumn(
        "so_far", running_total
    )
    median_rows = median_hour_rows.filter(
        median_rank_in_hour.between(
            F.col("so_far") - F.col("uses") + 1, F.col("so_far")
        )
    )
    return median_rows.select(
        "token",
        "frequency",
        "first_seen",
        "last_seen",
        "first_post_id",
        F.col("ts").alias("half_at"),
        "active_hours",
        "peak_hour",
        "peak_frequency",
    )


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten hashtags by growth relative to the previous 24 hours."""
    return rank_by_growth(read_table(spark, data_dir, "posts"))


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's lifecycle: first post, peak, median timestamp and last occurrence."""
    return profile_lifecycles(read_table(spark, data_dir, "posts"))
