"""Topic modelling of post text, to surface trends that have no hashtag.

Word embeddings are built from co-occurrences and clustered into themes with k-means. Each post is
assigned the theme with the highest total word weight. Words that co-occur with everything have no
significant associations and are filtered out, so no per-language stop word list is needed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import utc_date
from tagtide.functions.text import full_text, plain_words
from tagtide.functions.tokens import HASHTAGS
from tagtide.operators.associations import associations, count_pairs
from tagtide.operators.joins import LookupTable
from tagtide.operators.occurrences import deduplicate_posts
from tagtide.operators.projection import with_computed
from tagtide.operators.ranking import LEADERBOARD_SIZE, count_by, top_k
from tagtide.operators.vectors import embed, k_means
from tagtide.sources.catalog import read_table
from tagtide.workspace import materialize, write_scratch_table

CONTEXT_WINDOW_SIZE = 4
DIMENSIONS = 32
MAX_ITERATIONS = 20

# Millions of word pairs are tested, so require both repeated co-occurrence and a high z-score.
MIN_COOCCURRENCES = 3
MIN_Z_SCORE = 4.0


def _count_cooccurrences(texts: DataFrame) -> DataFrame:
    """Count pairs of different words within the context window, emitting each in both orders."""
    context_words = F.slice("words", F.col("place") + 2, CONTEXT_WINDOW_SIZE)
    word_pairs = (
        with_computed(texts, words=plain_words("text"))
        .select("lang", "words", F.posexplode("words").alias("place", "word"))
        .select("lang", "word", F.explode(context_words).alias("other"))
        .filter(F.col("word") != F.col("other"))
        .withColumns(
            {"item": F.least("word", "other"), "context": F.greatest("word", "other")}
        )
    )
    symmetric_pairs = F.stack(F.lit(2), "item", "context", "context", "item").alias(
        "item", "context"
    )
    return count_pairs(word_pairs).select("lang", symmetric_pairs, "count")


def learn_themes(texts: DataFrame, themes: int = 20, seed: int = 0) -> DataFrame:
    """Fit themes on `lang` and `text`; return `theme_no` and `strength` per informative `word`."""
    word_associations = associations(_count_cooccurrences(texts), MIN_Z_SCORE)
    frequent_pairs = materialize(
        word_associations.filter(F.col("observed") >= MIN_COOCCURRENCES)
    )
    weights = frequent_pairs.groupBy("item").agg(F.sum("weight").alias("strength"))
    embeddings = embed(frequent_pairs, DIMENSIONS).join(weights, "item")
    clustered = k_means(
        embeddings, themes, MAX_ITERATIONS, weight="strength", seed=seed
    )
    return clustered.withColumnsRenamed({"item": "word", "cluster_no": "theme_no"})


def assign_themes(posts: DataFrame, model: LookupTable) -> DataFrame:
    """Add `theme_no` to each post, or null if none of its words is in the model.

    Expects a unique `post_id` and a `text` column.
    """
    words = posts.select(
        "post_id", F.explode(F.array_distinct(plain_words("text"))).alias("word")
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    theme_scores = (
        model.join(words, ["word"])
        .groupBy("post_id", "theme_no")
        .agg(F.round(F.sum("strength"), 9).alias("support"))
    )
    best_themes = top_k(theme_scores, ["post_id"], 1, by=["support", "theme_no"])
    return posts.join(best_themes.select("post_id", "theme_no"), "post_id", "left")


def _rank_theme_hashtags(assignments: DataFrame, k: int) -> DataFrame:
    """Rank each theme's hashtags by in-theme post count times the theme's share of their posts.

    Raw counts would rank the same few popular hashtags first in every theme.
    """
    counts = count_by(
        assignments.withColumn("token", F.explode("tags")), "theme_no", "token"
    )
    share = F.col("frequency") / F.sum("frequency").over(Window.partitionBy("token"))
    scored = counts.withColumn("score", F.col("frequency") * share)
    return top_k(scored, ["theme_no"], k, by=["score", "token"])


def _collect_ranked_list(
    ranked: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    sorted_values = F.sort_array(F.collect_list(F.struct("rank", value_col)))[value_col]
    return ranked.groupBy("theme_no").agg(sorted_values.alias(output_col))


def describe_themes(
    posts: DataFrame, themes: int = 20, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each theme's top `k` words and hashtags, with its daily post count and share.

    The share is relative to all posts that day, including reposts and posts without a theme.
    """
    day = utc_date("ts").alias("day")
    text = F.coalesce(full_text(), "text").alias("text")
    unique_posts = write_scratch_table(
        deduplicate_posts(posts, "retweeted_id", "lang", day, text)
    )
    # Reposts duplicate existing text, so they are assigned a theme but excluded from training.
    model = LookupTable(
        learn_themes(unique_posts.filter(F.col("retweeted_id").isNull()), themes)
    )
    posts_with_tags = unique_posts.withColumn(
        "tags", F.array_distinct(HASHTAGS.find("text"))
    )
    assignments = materialize(
        assign_themes(posts_with_tags, model).select("theme_no", "day", "tags")
    )
    top_words = top_k(model.rows, ["theme_no"], k, by=["strength", "word"])
    top_tags = _rank_theme_hashtags(assignments, k)
    daily_counts = assignments.groupBy("theme_no", "day").agg(
        F.count("*").alias("post_count")
    )
    share = F.col("post_count") / F.sum("post_count").over(Window.partitionBy("day"))
    return (
        daily_counts.dropna(subset=["day"])
        .withColumn("post_share", share)
        .join(_collect_ranked_list(top_words, "word", "top_words"), "theme_no")
        .join(
            _collect_ranked_list(top_tags, "token", "top_hashtags"), "theme_no", "left"
        )
        .withColumn("top_hashtags", F.coalesce("top_hashtags", F.array()))
    )


def discover_post_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's themes, one row per theme and day, with top words, hashtags and share."""
    return describe_themes(read_table(spark, data_dir, "posts"))
