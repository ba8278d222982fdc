"""Graph analysis of mentions between accounts. Account names are normalized to lowercase."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.tokens import extract_mentioned_accounts
from tagtide.operators.graph import (
    Graph,
    symmetrize_edges,
    nearest_source,
    page_rank,
    propagate_labels,
)
from tagtide.operators.joins import lookup_join
from tagtide.operators.ranking import LEADERBOARD_SIZE, top_k
from tagtide.sources.catalog import read_table
from tagtide.sources.tables import save
from tagtide.workspace import new_run_folder


def _extract_mention_edges(posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one edge per mention, from author `src` to account `dst`, excluding self-mentions."""
    return (
        posts.withColumn("name", F.explode(extract_mentioned_accounts("text")))
        .select(
            F.lower("screen_name").alias("src"),
            F.lower("name").alias("dst"),
            *extra_cols
        )
        .filter(F.col("src") != F.col("dst"))
    )


def mention_links(posts: DataFrame) -> DataFrame:
    """Aggregate mentions by `author` and `target`, flagging reciprocal edges as `mutual`."""
    mentions = _extract_mention_edges(posts, "post_id", "ts").withColumnsRenamed(
        {"src": "author", "dst": "target"}
    )
    edges = mentions.groupBy("author", "target").agg(
        F.count_distinct("post_id").alias("post_count"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    pair_window = Window.partitionBy(
        F.least("author", "target"), F.greatest("author", "target")
    )
    return edges.withColumn("mutual", F.count("*").over(pair_window) == 2)


def write_mention_links(posts: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `mention_links` and return it."""
    return save(mention_links(posts), path)


def rank_accounts(posts: DataFrame, iterations: int = 20) -> DataFrame:
    """Score each `account` by PageRank over distinct edges, and count its `mentioners`."""
    with Graph(_extract_mention_edges(posts).distinct()) as graph:
        return page_rank(graph, iterations).toDF("account", "score", "mentioners")


def compute_hops_from_leaders(
    posts: DataFrame, num_leaders: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the distance in `hops` to each `account` from the nearest top-mentioned `leader`."""
    with Graph(_extract_mention_edges(posts).distinct()) as graph:
        degrees = graph.degrees()
        distances = nearest_source(
            graph, top_k(degrees, k=num_leaders, by=["in_degree", "vertex"])
        )
    all_accounts = degrees.select("vertex").join(distances, "vertex", "left")
    return all_accounts.toDF("account", "hops", "leader")


def detect_communities(posts: DataFrame, iterations: int = 10) -> DataFrame:
    """Group accounts into communities by label propagation over mutual mentions."""
    is_forward = F.col("src") < F.col("dst")
    mutual_pairs = (
        _extract_mention_edges(posts)
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg((F.bool_or(is_forward) & F.bool_or(~is_forward)).alias("mutual"))
        .filter("mutual")
    )
    with Graph(symmetrize_edges(mutual_pairs)) as graph:
        labels = propagate_labels(graph, iterations).toDF("account", "community")
    community_sizes = labels.groupBy("community").agg(F.count("*").alias("members"))
    return lookup_join(labels, community_sizes, ["community"]).select(
        "account", "community", "members"
    )


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the edge table underlying the mention leaderboard."""
    posts = read_table(spark, data_dir, "posts")
    return write_mention_links(posts, new_run_folder(spark, "mention_links"))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by PageRank, which repeated mentions from one account cannot inflate."""
    return rank_accounts(read_table(spark, data_dir, "posts"))


def mention_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's shortest-path distance from the ten most mentioned accounts."""
    return compute_hops_from_leaders(read_table(spark, data_dir, "posts"))


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities of accounts that mention each other."""
    return detect_communities(read_table(spark, data_dir, "posts"))
