"""Recommendations of hashtags that an author has not used yet.

A candidate's score is the sum of two terms. Affinity is its largest share of the co-occurrences of
any hashtag the author has used. Popularity is its share of daily authors, damped so that a past
spike does not drive recommendations.

All hashtag pairs are scored, but only a few are scanned per author. Each hashtag's co-occurring
hashtags are ranked once for all authors. An author who has used n hashtags excludes at most n
entries per list, so their top k lie within the first n + k ranks of those lists and of the
popularity ranking.

Exploding those ranks multiplies the row count, while Spark sizes tasks by their input. The exploded
rows are therefore counted up front and repartitioned across enough tasks to bound per-task memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import DAY, period_index
from tagtide.models.holdout import hold_out_last_day
from tagtide.operators.baskets import Baskets
from tagtide.operators.graph import symmetrize_edges
from tagtide.operators.joins import LookupTable, lookup_join
from tagtide.operators.occurrences import hashtags
from tagtide.operators.ordered import number_rows
from tagtide.operators.ranking import LEADERBOARD_SIZE, top_k
from tagtide.sources.catalog import read_table
from tagtide.workspace import materialize, materialize_with_metrics, compute_num_tasks

# Smoothing term added to a hashtag's total co-occurrences to down-weight low counts.
COOCCURRENCE_PRIOR = 10

# Taking the maximum of several shares overestimates affinity, so popularity is weighted up.
POPULARITY_WEIGHT = 4.0

_RANKS_PER_CHUNK = 1024

# An author's candidates are salted across tasks, with one bucket (`lane`) per this many ranks.
_PLACES_PER_LANE = 64


def _rank_candidates(
    daily_usage: DataFrame, user_hashtags: DataFrame, min_authors: int
) -> DataFrame:
    """Return the damped `popularity` and rank (`place`) of hashtags with at least `min_authors`."""
    author_counts = user_hashtags.groupBy("token").agg(F.count("*").alias("authors"))
    daily_counts = daily_usage.groupBy("token", "day").count()
    popularity = daily_counts.groupBy("token").agg(
        F.round(F.sum(F.sqrt("count")) ** 2, 6).alias("popularity")
    )
    candidates = popularity.join(
        author_counts.filter(F.col("authors") >= min_authors), "token", "left_semi"
    )
    ranked = number_rows(candidates, [], [F.desc("popularity"), F.desc("token")])
    return ranked.select("token", "popularity", F.col("row_no").alias("place"))


def _popularity_score(candidates: LookupTable) -> Column:
    return POPULARITY_WEIGHT * F.col("popularity") / candidates.metrics["total"]


def _rank_cooccurring_hashtags(posts: DataFrame, candidates: LookupTable) -> DataFrame:
    """Return the `score` and rank (`place`) of each `token` co-occurring with a `source` hashtag.

    `places` is the number of tokens ranked for that source.
    """
    post_hashtags = hashtags(posts.filter(F.col("retweeted_id").isNull()), "post_id")
    basket_items = candidates.join(post_hashtags, ["token"], "left_semi").select(
        "post_id", "token"
    )
    pairs = (
        Baskets(basket_items.toDF("basket", "item"))
        .frequent_pairs()
        .toDF("src", "dst", "together")
    )
    edges = materialize(
        symmetrize_edges(pairs, "together").toDF("source", "token", "together")
    )
    totals = edges.groupBy("source").agg(
        (F.sum("together") + COOCCURRENCE_PRIOR).alias("pairings")
    )
    score = F.round(
        F.col("together") / F.col("pairings") + _popularity_score(candidates), 12
    )
    scored = candidates.join(lookup_join(edges, totals, ["source"]), ["token"]).select(
        "source", "token", score.alias("score")
    )
    ranked = number_rows(scored, ["source"], [F.desc("score"), F.desc("token")])
    return ranked.withColumnsRenamed({"row_no": "place", "row_count": "places"})


def _explode_ranks(authors: DataFrame, max_rank_col: str, num_tasks: int) -> DataFrame:
    """Explode each row into ranks (`place`) 1 to `max_rank_col`, in chunks to avoid author skew."""
    chunk_starts = F.sequence(F.lit(1), F.col(max_rank_col), F.lit(_RANKS_PER_CHUNK))
    chunks = authors.withColumn("start", F.explode(chunk_starts)).repartition(
        num_tasks, "user_id", "start"
    )
    chunk_end = F.least(F.col("start") + _RANKS_PER_CHUNK - 1, max_rank_col)
    return chunks.withColumn("place", F.explode(F.sequence("start", chunk_end)))


def recommend(
    posts: DataFrame, k: int = LEADERBOARD_SIZE, min_authors: int = 5
) -> DataFrame:
    """Return the top `k` unused hashtags per author who has used any: `user_id`, `rank`, `token`."""
    authored_posts = posts.filter(F.col("user_id").isNotNull())
    daily_usage = materialize(
        hashtags(
            authored_posts, "user_id", period_index("ts", DAY).alias("day")
        ).distinct()
    )
    user_hashtags = materialize(daily_usage.select("user_id", "token").distinct())
    candidates = LookupTable(
        _rank_candidates(daily_usage, user_hashtags, min_authors),
        total=F.sum("popularity"),
    )
    cooccurrences = LookupTable(_rank_cooccurring_hashtags(authored_posts, candidates))
    total_ranks = F.coalesce(F.sum("last"), F.lit(0))
    authors = user_hashtags.groupBy("user_id").agg((F.count("*") + k).alias("last"))
    num_salt_buckets = F.ceil(F.col("last") / _PLACES_PER_LANE)
    rank_limits = LookupTable(
        authors.withColumn("lanes", num_salt_buckets), places=total_ranks
    )
    history = materialize(rank_limits.join(user_hashtags, ["user_id"]))

    list_sizes = cooccurrences.rows.filter("place = 1").select("source", "places")
    sources = lookup_join(
        history.withColumnRenamed("token", "source"), list_sizes, ["source"]
    )
    source_limits, source_metrics = materialize_with_metrics(
        sources.withColumn("last", F.least("last", "places")).drop("places"),
        places=total_ranks,
    )
    # An author's popularity candidates and history are each bounded by their rank limit.
    num_tasks = compute_num_tasks(
        posts.sparkSession, source_metrics["places"] + 2 * rank_limits.metrics["places"]
    )
    related = cooccurrences.join(
        _explode_ranks(source_limits, "last", num_tasks), ["source", "place"]
    )
    if cooccurrences.is_small:
        # The broadcast join preserves partitioning, so deduplicating each chunk needs no shuffle.
        grouped = related.groupBy("user_id", "start", "lanes", "token")
        related = grouped.agg(F.max("score").alias("score"))
    popular = candidates.join(
        _explode_ranks(rank_limits.rows, "last", num_tasks), ["place"]
    )
    salted_keys = [
        "user_id",
        F.pmod(F.xxhash64("token"), "lanes").alias("lane"),
        "token",
    ]
    unused = (
        related.select(*salted_keys, "score")
        .union(popular.select(*salted_keys, F.round(_popularity_score(candidates), 12)))
        .unionByName(
            history.select(*salted_keys, F.lit(True).alias("used")),
            allowMissingColumns=True,
        )
        .repartition(num_tasks, "user_id", "lane")
        .groupBy("user_id", "lane", "token")
        .agg(F.max("score").alias("score"), F.max("used").alias("used"))
        .filter(F.col("used").isNull())
    )
    return top_k(unused, ["user_id"], k, by=["score", "token"]).select(
        "user_id", "rank", "token"
    )


def recommend_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unused hashtags per author, training on posts before the archive's last day."""
    posts = read_table(spark, data_dir, "posts").filter(F.col("user_id").isNotNull())
    return recommend(hold_out_last_day(posts).training)
