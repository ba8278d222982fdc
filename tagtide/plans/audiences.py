"""Hashtag audience overlap, growth and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import utc_date
from tagtide.operators.occurrences import hashtags
from tagtide.operators.similar_sets import find_similar_sets
from tagtide.sources.catalog import read_table


def find_audience_overlaps(
    posts: DataFrame, min_similarity: float = 0.3, min_authors: int = 5
) -> DataFrame:
    """Find hashtag pairs whose author sets have Jaccard `similarity` >= `min_similarity`."""
    occurrences = hashtags(posts.dropna(subset=["user_id"]), "user_id")
    pairs = find_similar_sets(
        occurrences.toDF("member", "name"), min_similarity, min_authors
    )
    return pairs.toDF("token_a", "token_b", "shared_authors", "similarity")


def compute_audience_growth(posts: DataFrame) -> DataFrame:
    """Count each hashtag's daily authors: total, new and retained from the previous day."""
    occurrences = hashtags(
        posts.dropna(subset=["user_id", "ts"]), "user_id", utc_date("ts").alias("day")
    )
    # An author has one row per hashtag and day, so the number of days bounds each window partition.
    previous_day = F.lag("day").over(
        Window.partitionBy("token", "user_id").orderBy("day")
    )
    daily_activity = occurrences.distinct().withColumn(
        "days_away", F.datediff("day", previous_day)
    )
    return daily_activity.groupBy("token", "day").agg(
        F.count("*").alias("authors"),
        F.count_if(F.col("days_away").isNull()).alias("new_authors"),
        F.count_if(F.col("days_away") == 1).alias("retained_authors"),
    )


def similar_audience_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs with similar author sets, and their shared author counts."""
    return find_audience_overlaps(read_table(spark, data_dir, "posts"))


def hashtag_audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of total, new and retained authors per hashtag."""
    return compute_audience_growth(read_table(spark, data_dir, "posts"))
