"""Clustering of hashtags by hourly usage profile, to separate recurring usage from trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import HOUR, HOURS_PER_DAY, period_index
from tagtide.operators.occurrences import filter_dated_posts, hashtags
from tagtide.operators.vectors import k_means
from tagtide.sources.catalog import read_table

MAX_ITERATIONS = 100


def build_hourly_profiles(posts: DataFrame, min_occurrences: int = 10) -> DataFrame:
    """Build the hourly profile of each hashtag that occurs at least `min_occurrences` times.

    Returns `token`, `frequency` and `rhythm`, the share of occurrences in each of 24 UTC hours.
    """
    hour_of_day = F.pmod(period_index("ts", HOUR), F.lit(HOURS_PER_DAY)).alias("hour")
    hourly_shares = [
        F.count_if(F.col("hour") == hour) / F.count("*")
        for hour in range(HOURS_PER_DAY)
    ]
    return (
        hashtags(filter_dated_posts(posts), hour_of_day)
        .groupBy("token")
        .agg(F.count("*").alias("frequency"), F.array(*hourly_shares).alias("rhythm"))
        .filter(F.col("frequency") >= min_occurrences)
    )


def cluster_hourly_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on `build_hourly_profiles` output; return `token`, `frequency`, `cluster_no`."""
    return k_means(
        profiles.withColumnRenamed("rhythm", "vector"),
        num_clusters,
        MAX_ITERATIONS,
        seed=seed,
    )


def cluster_hashtag_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's frequent hashtags into four clusters by hourly profile."""
    return cluster_hourly_profiles(
        build_hourly_profiles(read_table(spark, data_dir, "posts"))
    )
