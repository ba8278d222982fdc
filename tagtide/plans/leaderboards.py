"""Leaderboards over the post archive by subscription, by day and language, and by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import DASHBOARD_SUBSCRIPTION, FULL_TEXT_SUBSCRIPTION
from tagtide.functions.clock import utc_date
from tagtide.functions.tokens import HASHTAGS, MENTIONS, TokenRule
from tagtide.operators.matching import Subscription
from tagtide.operators.occurrences import (
    extract_cleaned_hashtags,
    filter_dated_posts,
    hashtags,
    occurrences,
    tokens,
    with_full_text,
)
from tagtide.operators.ranking import LEADERBOARD_SIZE, count_by, leaderboard, top_k
from tagtide.sources.catalog import read_table

UNKNOWN_LANGUAGE = "und"


def rank_tokens(
    posts: DataFrame,
    subscription: Subscription,
    rule: TokenRule,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Rank the tokens in a subscription's posts, returning `rank`, `token` and `frequency`."""
    return leaderboard(occurrences(posts.filter(subscription.matches()), rule), k=k)


def rank_full_text_hashtags(
    posts: DataFrame, subscription: Subscription, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank a subscription's hashtags in cleaned full text, using the original text for reposts."""
    return leaderboard(
        extract_cleaned_hashtags(with_full_text(posts).filter(subscription.matches())),
        k=k,
    )


def rank_by_day_and_language(posts: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank hashtags and mentions per day and language, per day, per language and overall."""
    day = utc_date("ts").alias("day")
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    # Pre-aggregate so the four grouping sets expand distinct tokens rather than every occurrence.
    counts = count_by(
        tokens(filter_dated_posts(posts), day, lang), "day", "lang", "kind", "token"
    )
    scopes = [["day", "lang"], ["day"], ["lang"], []]
    rollups = counts.groupingSets(
        [[*scope, "kind", "token"] for scope in scopes], "day", "lang", "kind", "token"
    ).agg(F.sum("frequency").alias("frequency"))
    has_day = F.col("day").isNotNull()
    has_lang = F.col("lang").isNotNull()
    scope = (
        F.when(has_day & has_lang, "day_lang")
        .when(has_day, "day")
        .when(has_lang, "lang")
    )
    scoped_counts = rollups.withColumn("scope", scope.otherwise("all"))
    return top_k(scoped_counts, ["scope", "day", "lang", "kind"], k)


def rank_by_map_cell(posts: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank hashtags per one-degree map cell, with the cell's total occurrences as `cell_total`."""
    cell_cols = ["cell_west", "cell_south"]
    geotagged = posts.filter(
        F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    )
    cell_hashtags = hashtags(
        geotagged, F.floor("lon").alias("cell_west"), F.floor("lat").alias("cell_south")
    )
    counts = count_by(cell_hashtags, *cell_cols, "token")
    totals = counts.groupBy(*cell_cols).agg(F.sum("frequency").alias("cell_total"))
    return top_k(counts, cell_cols, k).join(totals, cell_cols)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in archived English posts matching the dashboard's keyword."""
    return rank_tokens(
        read_table(spark, data_dir, "posts"), DASHBOARD_SUBSCRIPTION, HASHTAGS
    )


def top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten mentions in archived English posts matching the dashboard's keyword."""
    return rank_tokens(
        read_table(spark, data_dir, "posts"), DASHBOARD_SUBSCRIPTION, MENTIONS
    )


def top_hashtags_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in the cleaned full text of archived posts matching a keyword."""
    return rank_full_text_hashtags(
        read_table(spark, data_dir, "posts"), FULL_TEXT_SUBSCRIPTION
    )


def language_day_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-ten leaderboards per day and language, rolled up over days, languages and both."""
    return rank_by_day_and_language(read_table(spark, data_dir, "posts"))


def geo_cell_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in each one-degree map cell."""
    return rank_by_map_cell(read_table(spark, data_dir, "posts"))
