"""Hashtag prediction from the other words in a post.

The model is a sparse naive Bayes classifier. A label's score starts at its log prior, and each word
that co-occurs with it significantly more often than chance adds its log lift. Training and scoring
use only joins and aggregations, so the vocabulary never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.text import plain_words
from tagtide.functions.tokens import HASHTAGS
from tagtide.models.holdout import hold_out_last_day
from tagtide.operators.associations import associations, count_pairs
from tagtide.operators.joins import LookupTable
from tagtide.operators.occurrences import filter_dated_posts, deduplicate_posts
from tagtide.operators.projection import with_computed
from tagtide.operators.ranking import leaderboard, top_k
from tagtide.sources.catalog import read_table
from tagtide.workspace import materialize

# Added to every post so that the most frequent labels are always available as fallbacks.
_BIAS_FEATURE = ""


def _words() -> Column:
    return F.array_distinct(plain_words("text"))


class HashtagSuggester:
    """Classifier over the top `labels` hashtags by post count. Expects one row per post."""

    def __init__(self, training_posts: DataFrame, labels: int = 100, k: int = 3):
        self.k = k
        post_hashtags = F.array_distinct(HASHTAGS.find("text"))
        top_labels = leaderboard(
            training_posts.select(F.explode(post_hashtags).alias("token")), k=labels
        )
        self._labels = LookupTable(
            top_labels.select("token", "rank", F.log("frequency").alias("prior"))
        )

        label_names = self._labels.rows.select(F.collect_list("token")).scalar()
        label_word_pairs = (
            with_computed(
                training_posts.withColumn("names", label_names),
                own=F.array_intersect(post_hashtags, "names"),
            )
            .filter(F.array_size("own") > 0)
            .select("lang", "own", F.explode(_words()).alias("context"))
            .select("lang", F.explode("own").alias("item"), "context")
        )
        feature_weights = associations(count_pairs(label_word_pairs)).select(
            "item", "context", "weight"
        )
        # Features only increase scores, so only the k most frequent labels can rank without one.
        fallback_labels = self._labels.rows.filter(F.col("rank") <= k)
        fallback_weights = fallback_labels.select(
            "token", F.lit(_BIAS_FEATURE), F.lit(0.0)
        )
        self._cues = LookupTable(
            feature_weights.union(fallback_weights).toDF("token", "word", "weight")
        )

    def suggest(self, posts: DataFrame) -> DataFrame:
        """Return the `k` most likely labels for each post: `post_id`, `rank`, `token`."""
        # Repartition the posts now to avoid shuffling the much larger join output later.
        words = posts.repartition("post_id").select(
            "post_id", F.explode(F.array_append(_words(), _BIAS_FEATURE)).alias("word")
        )
        matched_features = self._cues.join(words, ["word"])
        label_weights = matched_features.groupBy("post_id", "token").agg(
            F.sum("weight").alias("weight")
        )
        score = F.round(F.col("prior") + F.col("weight"), 9).alias("score")
        scored = self._labels.join(label_weights, ["token"]).select(
            "post_id", "token", score
        )
        return top_k(scored, ["post_id"], self.k, by=["score", "token"]).drop("score")


def suggest_for_last_day(posts: DataFrame, labels: int = 100, k: int = 3) -> DataFrame:
    """Suggest hashtags for the latest day's original posts, training on earlier original posts."""
    unique_posts = deduplicate_posts(posts, "ts", "lang", "text", "retweeted_id")
    originals = filter_dated_posts(unique_posts).filter(
        F.col("retweeted_id").isNull() & F.col("text").isNotNull()
    )
    split = hold_out_last_day(materialize(originals))
    return HashtagSuggester(split.training, labels, k).suggest(split.held_out)


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three hashtags for each original post on the archive's last day, tagged or not."""
    return suggest_for_last_day(read_table(spark, data_dir, "posts"))
