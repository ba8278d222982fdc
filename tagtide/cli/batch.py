"""Batch commands. Each returns a DataFrame, and its docstring is used as the CLI help text."""

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.tokens import HASHTAGS, MENTIONS
from tagtide.operators.matching import BoundingBox, Subscription
from tagtide.plans import estimates, feed, mentions, snapshots, topic_logs, vocabulary
from tagtide.plans.leaderboards import rank_full_text_hashtags, rank_tokens
from tagtide.plans.maintenance import (
    CurrentPosts,
    DailyCounts,
    MergedTotals,
    apply_delete_notices,
)
from tagtide.queries import get_builtin_queries
from tagtide.sources.catalog import read_table
from tagtide.sources.tables import QuarantineSplit

TOKEN_CHOICES = ("hashtags", "mentions", "full-text-hashtags")

# Maps each `build` target to its source table and the function that writes it to a path.
DERIVED_TABLES: dict[
    str, tuple[str, Callable[[DataFrame, str], DataFrame | QuarantineSplit]]
] = {
    "token-index": ("posts", vocabulary.write_token_index),
    "mention-links": ("posts", mentions.write_mention_links),
    "frequency-summaries": ("posts", estimates.write_frequency_summaries),
    "author-summaries": ("posts", estimates.write_author_summaries),
    "typed-feed": ("feed_messages", feed.write_typed_feed),
    "rejects": ("feed_messages", feed.write_rejects),
    "snapshot-history": ("envelope_records", topic_logs.write_snapshot_history),
    "snapshot-entries": ("snapshot_records", snapshots.write_entry_history),
}


def subscription_from_args(args: Namespace) -> Subscription:
    """Build a subscription from CLI arguments. With no keywords or box, it matches any text."""
    if args.box:
        return Subscription(args.keywords or (), args.languages, BoundingBox(*args.box))
    return Subscription(args.keywords or None, args.languages)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query."""
    return get_builtin_queries()[args.name](spark, args.data)


def leaderboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the hashtags or mentions in archived posts that match the given keywords."""
    posts = read_table(spark, args.data, "posts")
    subscription = subscription_from_args(args)
    if args.of == "full-text-hashtags":
        return rank_full_text_hashtags(posts, subscription, args.top)
    rule = MENTIONS if args.of == "mentions" else HASHTAGS
    return rank_tokens(posts, subscription, rule, args.top)


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a derived table, overwriting any previous output."""
    source_table, writer = DERIVED_TABLES[args.table]
    result = writer(
        read_table(spark, args.data, source_table), f"{args.folder}/{args.table}"
    )
    return result.accepted if isinstance(result, QuarantineSplit) else result


def merge_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally merge new envelope records into the saved totals."""
    totals = MergedTotals(spark, f"{args.folder}/merged-totals")
    totals.seed(read_table(spark, args.data, "saved_totals"))
    return totals.merge(read_table(spark, args.data, "envelope_records")).read()


def merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the feed's posts into a copy of the archive that has one row per post."""
    archive = CurrentPosts(spark, f"{args.folder}/current-posts")
    archive.seed(read_table(spark, args.data, "posts"))
    return archive.merge(read_table(spark, args.data, "feed_messages")).read()


def retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the archive with the feed's deletes applied, and list the counts that decrease."""
    return apply_delete_notices(
        read_table(spark, args.data, "posts"),
        read_table(spark, args.data, "feed_messages"),
        f"{args.folder}/retracted-archive",
    )


def load_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load completed days, by arrival date, into the daily counts."""
    counts = DailyCounts(spark, f"{args.folder}/daily-counts")
    cutoff_date = args.before or datetime.now(UTC).date()
    return counts.load(read_table(spark, args.data, "posts"), cutoff_date).read()
