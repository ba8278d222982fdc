"""Subscription matching, keyword analytics and query expansion over the post archive."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import BAY_AREA, DASHBOARD_SUBSCRIPTION
from tagtide.functions.clock import utc_date, utc_hour
from tagtide.functions.tokens import HASHTAGS, TOKENS, TokenRule, classify_token
from tagtide.operators.joins import LookupTable, lookup_join
from tagtide.operators.matching import KeywordIndex, Subscription, SubscriptionIndex
from tagtide.operators.occurrences import filter_dated_posts, hashtags
from tagtide.operators.projection import with_computed
from tagtide.operators.ranking import LEADERBOARD_SIZE, count_by, leaderboard, top_k
from tagtide.sources.catalog import read_table
from tagtide.workspace import materialize, get_shuffle_partitions


def _filter_posts_with_tokens(posts: DataFrame, rule: TokenRule) -> DataFrame:
    """Extract tokens into `found` and drop posts without any, to reduce the cost of matching."""
    return with_computed(posts, found=rule.find("text")).filter(
        F.array_size("found") > 0
    )


def select_posts(posts: DataFrame, subscription: Subscription) -> DataFrame:
    """Return the posts matching a subscription, with `by_keyword` and `by_box` match flags."""
    flagged_posts = with_computed(
        posts.filter(subscription.by_language()),
        by_keyword=subscription.by_keyword(),
        by_box=subscription.by_box(),
    )
    return flagged_posts.filter(F.col("by_keyword") | F.col("by_box"))


def rank_per_subscription(
    posts: DataFrame, subscriptions: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank hashtags and mentions for all subscriptions in one pass over the posts."""
    matches = SubscriptionIndex(subscriptions).match(
        _filter_posts_with_tokens(posts, TOKENS)
    )
    occurrences = matches.select("subscription_id", F.explode("found").alias("token"))
    return leaderboard(
        occurrences.withColumn("kind", classify_token("token")),
        ["subscription_id", "kind"],
        k,
    )


def rank_per_keyword(
    posts: DataFrame, subscriptions: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank hashtags per keyword. `lift` is the per-keyword share divided by the overall share."""
    matches = KeywordIndex(subscriptions).match(
        _filter_posts_with_tokens(posts, HASHTAGS)
    )
    counts = count_by(
        matches.withColumn("token", F.explode("found")), "keyword", "token"
    )
    keyword_totals = counts.groupBy("keyword").agg(
        F.sum("frequency").alias("keyword_total")
    )
    top_hashtags = top_k(counts, ["keyword"], k).join(keyword_totals, "keyword")

    overall_counts = hashtags(posts).groupBy("token").agg(F.count("*").alias("overall"))
    keyword_share = F.col("frequency") / F.col("keyword_total")
    overall_share = F.col("overall") / overall_counts.select(F.sum("overall")).scalar()
    return lookup_join(overall_counts, top_hashtags, ["token"]).select(
        "keyword",
        "rank",
        "token",
        "frequency",
        (keyword_share / overall_share).alias("lift"),
    )


def count_hourly_keyword_posts(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count distinct posts per keyword for every hour with posts, using zero where none match."""
    index = KeywordIndex(subscriptions)
    hourly_posts = filter_dated_posts(posts).select(
        utc_hour("ts").alias("hour_start"), "post_id", "text"
    )
    match_counts = (
        index.match(hourly_posts)
        .groupBy("keyword", "hour_start")
        .agg(F.count_distinct("post_id").alias("post_count"))
    )
    hourly_totals = LookupTable(
        hourly_posts.groupBy("hour_start")
        .agg(F.count_distinct("post_id").alias("all_posts"))
        .withColumn("day", utc_date("hour_start"))
    )
    # Explode the days per keyword, then join to their hours. The date range bounds the array size.
    days = hourly_totals.rows.select(F.collect_set("day")).scalar()
    keywords = index.keywords().repartition(
        get_shuffle_partitions(posts.sparkSession), "keyword"
    )
    keyword_hours = hourly_totals.join(
        keywords.withColumn("day", F.explode(days)), ["day"]
    )
    zero_filled = keyword_hours.join(
        match_counts, ["keyword", "hour_start"], "left"
    ).fillna({"post_count": 0})
    share = F.col("post_count") / F.col("all_posts")
    return zero_filled.select(
        "keyword", "hour_start", "post_count", share.alias("post_share")
    )


def audit_subscriptions(posts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each subscription's `deliveries` count, last delivery time and `same_as` duplicate id.

    Among subscriptions with identical deliveries, `same_as` points the others to the smallest id.
    Deliveries are compared by count and a sum of hashes to avoid comparing the full lists.
    """
    delivery_hash = F.xxhash64("post_id", "received_at").cast("decimal(20, 0)")
    matches = SubscriptionIndex(subscriptions).match(posts)
    delivery_stats = materialize(
        matches.groupBy("subscription_id").agg(
            F.count("*").alias("deliveries"),
            F.max("received_at").alias("last_delivery"),
            F.sum(delivery_hash).alias("digest"),
        )
    )
    fingerprint_cols = ["deliveries", "digest"]
    canonical_ids = delivery_stats.groupBy(*fingerprint_cols).agg(
        F.min("subscription_id").alias("first")
    )
    joined = subscriptions.join(
        lookup_join(delivery_stats, canonical_ids, fingerprint_cols),
        "subscription_id",
        "left",
    )
    return joined.select(
        "subscription_id",
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        "last_delivery",
        F.nullif(F.col("first"), F.col("subscription_id")).alias("same_as"),
    )


def expand_subscription(
    posts: DataFrame,
    subscription: Subscription,
    iterations: int = 5,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Iteratively add the top `k` untracked hashtags from the posts matched so far.

    Returns each added hashtag with its iteration as `round_no` and the number of rows matched
    in that iteration as `caught_rows`.
    """
    candidates = posts.filter(subscription.by_language())
    flagged_posts = with_computed(
        candidates, seed=subscription.matches(), found=HASHTAGS.find("text")
    )
    # Read the text only once. Iterations scan just the hashtags of rows that could match.
    matchable_rows = materialize(
        flagged_posts.select("seed", "found").filter(
            F.col("seed") | (F.array_size("found") > 0)
        )
    )
    tracked: list[str] = []
    leaderboards = []
    for iteration in range(1, iterations + 1):
        tracked_array = F.lit(tracked).cast("array<string>")
        matches = matchable_rows.filter(
            F.col("seed") | F.arrays_overlap("found", tracked_array)
        )
        # Append an empty sentinel token to every row to get the row count in the same aggregation.
        occurrences = matches.select(
            F.explode(F.array_append("found", "")).alias("token")
        )
        counts = count_by(
            occurrences.filter(~F.array_contains(tracked_array, F.col("token"))),
            "token",
        )
        is_row_count = F.col("token") == ""
        top_tokens = materialize(
            top_k(counts, k=k + 1, by=[is_row_count, "frequency", "token"])
        )
        frequency_by_token = {row.token: row.frequency for row in top_tokens.collect()}
        leaderboards.append(
            top_tokens.filter(~is_row_count).select(
                F.lit(iteration).cast("long").alias("round_no"),
                (F.col("rank") - 1).alias("rank"),
                "token",
                "frequency",
                F.lit(frequency_by_token.pop("", 0)).cast("long").alias("caught_rows"),
            )
        )
        if not frequency_by_token:
            break
        tracked.extend(frequency_by_token)
    return reduce(DataFrame.unionByName, leaderboards)


def filter_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English posts that match the dashboard's keyword or bounding box."""
    subscription = replace(DASHBOARD_SUBSCRIPTION, box=BAY_AREA)
    matches = select_posts(read_table(spark, data_dir, "posts"), subscription)
    return matches.select("post_id", "received_at", "text", "by_keyword", "by_box")


def subscription_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags and top ten mentions for every stored subscription."""
    return rank_per_subscription(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "subscriptions"),
    )


def subscription_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery statistics that identify unmatched and duplicate subscriptions."""
    return audit_subscriptions(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "subscriptions"),
    )


def keyword_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags for each tracked keyword, with their lift."""
    return rank_per_keyword(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "subscriptions"),
    )


def keyword_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked keyword's hourly post count and share of all posts, including zeros."""
    return count_hourly_keyword_posts(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "subscriptions"),
    )


def expand_tracked_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to fifty hashtags by expanding the dashboard's keyword over five iterations."""
    return expand_subscription(
        read_table(spark, data_dir, "posts"), DASHBOARD_SUBSCRIPTION
    )
