"""Screen name history and mention counts per account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tokens import MENTIONS, extract_mentioned_accounts
from tagtide.operators.joins import lookup_join
from tagtide.operators.occurrences import occurrences
from tagtide.operators.ranking import count_by
from tagtide.sources.catalog import read_table
from tagtide.workspace import materialize


def _latest(col_name: str) -> Column:
    """Aggregate `col_name` to its value at the latest `last_seen`, taking the greatest on ties."""
    return F.max(F.struct("last_seen", col_name))[col_name]


def build_name_history(posts: DataFrame) -> DataFrame:
    """List each lower-cased `name` under which a `user_id` has posted, and its `current_name`."""
    valid_posts = posts.dropna(subset=["user_id", "screen_name", "ts"])
    name_history = materialize(
        valid_posts.groupBy("user_id", F.lower("screen_name").alias("name")).agg(
            F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
        )
    )
    current_names = name_history.groupBy("user_id").agg(
        _latest("name").alias("current_name")
    )
    return lookup_join(name_history, current_names, ["user_id"])


def count_mentions_per_account(posts: DataFrame) -> DataFrame:
    """Count mentions per known account across case, trailing punctuation and former names.

    A name used by several accounts resolves to the most recent one. `spellings` is the number of
    distinct tokens a leaderboard counts separately, and `top_frequency` is their highest count.
    """
    name_owners = (
        build_name_history(posts)
        .withColumn("account", F.struct("user_id", "current_name"))
        .groupBy("name")
        .agg(_latest("account").alias("account"))
    )
    normalized_name = F.lower(F.get(extract_mentioned_accounts("token"), 0)).alias(
        "name"
    )
    token_counts = count_by(occurrences(posts, MENTIONS), "token")
    name_counts = token_counts.groupBy(normalized_name).agg(
        F.sum("frequency").alias("frequency"),
        F.count("*").alias("spellings"),
        F.max("frequency").alias("top_frequency"),
    )
    resolved = name_counts.join(name_owners, "name")
    return resolved.groupBy("account.user_id", "account.current_name").agg(
        F.sum("frequency").alias("frequency"),
        F.sum("spellings").alias("spellings"),
        F.max("top_frequency").alias("top_frequency"),
    )


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's screen names, their first and last use, and its current name."""
    return build_name_history(read_table(spark, data_dir, "posts"))


def account_mention_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total mentions per account, combining spelling variants and former names."""
    return count_mentions_per_account(read_table(spark, data_dir, "posts"))
