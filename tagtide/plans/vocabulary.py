"""Token statistics for the archive: occurrences, frequencies, spelling variants and authors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import utc_date
from tagtide.functions.text import full_text
from tagtide.functions.tokens import TOKENS, classify_token, pieces
from tagtide.functions.unicode_forms import normalize_nfc
from tagtide.operators.occurrences import (
    extract_cleaned_hashtags,
    hashtags,
    with_full_text,
)
from tagtide.operators.ranking import count_by
from tagtide.sources.catalog import read_table
from tagtide.sources.tables import save
from tagtide.workspace import new_run_folder, get_shuffle_partitions

_WORD_CHARS = r"\p{L}\p{M}\p{N}_"
_HASHTAG_PATTERN = f"(?:^|[^{_WORD_CHARS}])(#[{_WORD_CHARS}]{{2,}})"

# The feed ends truncated text with an ellipsis and prefixes reposts with "RT" and "@name:".
_ELLIPSIS = "…"
_REPOST_PREFIX_TOKENS = 2

# Skew threshold: a post with more deliveries has too much text to collect into one row.
# The value does not affect results.
_HOT_DELIVERIES = 1000


def token_index(posts: DataFrame) -> DataFrame:
    """Return every hashtag and mention occurrence with its post, day and position in the text."""
    candidates = posts.filter(F.col("text").contains("#") | F.col("text").contains("@"))
    exploded = candidates.select(
        "post_id", "ts", F.posexplode(pieces("text")).alias("piece_no", "token")
    )
    return exploded.filter(TOKENS.accepts("token")).select(
        "post_id",
        utc_date("ts").alias("day"),
        F.col("piece_no").cast("long"),
        classify_token("token").alias("kind"),
        "token",
    )


def write_token_index(posts: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `token_index`, partitioned by day and kind."""
    return save(token_index(posts), path, partition_by=["day", "kind"])


def _find_skewed_post_ids(posts: DataFrame) -> list[int | None]:
    """Return the post ids above the skew threshold, capped at the number of shuffle partitions.

    Any id excluded by the cap has fewer rows than an average task.
    """
    skewed = count_by(posts, "post_id").filter(F.col("frequency") > _HOT_DELIVERIES)
    most_skewed = skewed.orderBy(F.desc("frequency")).limit(
        get_shuffle_partitions(posts.sparkSession)
    )
    return [row.post_id for row in most_skewed.collect()]


def _gathered_uses(texts: DataFrame) -> DataFrame:
    """Return one row per `token` occurrence, with `post_id` set only on the first in each post."""
    # Shuffling raw rows moves less data than the partial lists that `groupBy` alone would produce.
    by_post = texts.repartition("post_id").groupBy("post_id")
    combined_text = F.array_join(F.collect_list("text"), " ")
    post_tokens = by_post.agg(F.sort_array(pieces(combined_text)).alias("pieces"))
    exploded = post_tokens.select(
        "*", F.posexplode("pieces").alias("piece_no", "token")
    )
    is_first = ~F.col("token").eqNullSafe(F.get("pieces", F.col("piece_no") - 1))
    post_id = F.when(is_first, F.col("post_id")).alias("post_id")
    return exploded.select("token", post_id, F.lit(1).alias("frequency"))


def _count_tokens_per_post(texts: DataFrame) -> DataFrame:
    """Count occurrences by `token` and `post_id`, which spreads a skewed post across tasks."""
    tokens = texts.select("post_id", F.explode(pieces("text")).alias("token"))
    return count_by(tokens, "token", "post_id")


def count_vocabulary(posts: DataFrame) -> DataFrame:
    """Count occurrences and distinct posts per token, including plain words and empty tokens.

    A post's deliveries are grouped before tokenizing, because whole texts shuffle far fewer bytes
    than their tokens. A first pass over just the ids finds the posts that are too skewed for that.
    """
    texts = posts.select("post_id", "text").filter(F.col("text").isNotNull())
    if skewed_ids := _find_skewed_post_ids(posts):
        is_skewed = F.coalesce(
            F.col("post_id").isin(skewed_ids), F.col("post_id").isNull()
        )
        occurrences = _gathered_uses(texts.filter(~is_skewed)).unionByName(
            _count_tokens_per_post(texts.filter(is_skewed))
        )
    else:
        occurrences = _gathered_uses(texts)
    counts = occurrences.groupBy("token").agg(
        F.sum("frequency").alias("frequency"), F.count("post_id").alias("post_count")
    )
    return counts.select(
        "token",
        F.length("token").cast("long").alias("code_points"),
        F.when(TOKENS.accepts("token"), classify_token("token"))
        .otherwise("word")
        .alias("kind"),
        "frequency",
        "post_count",
    )


def count_normalized_hashtags(posts: DataFrame) -> DataFrame:
    """Count hashtags, ignoring case, Unicode composition and surrounding punctuation."""
    # NFC normalization never crosses a space, so each distinct token only needs normalizing
    # once. This limits the input of the only Python UDF to the size of the vocabulary.
    candidates = posts.filter(F.col("text").contains("#"))
    tokens = candidates.select(F.explode(pieces("text")).alias("piece"))
    token_counts = count_by(tokens.filter(F.col("piece").contains("#")), "piece")
    normalized = token_counts.withColumn("piece", normalize_nfc("piece"))
    extracted = normalized.withColumn(
        "spelling", F.explode(F.regexp_extract_all("piece", F.lit(_HASHTAG_PATTERN), 1))
    )
    spelling_counts = extracted.groupBy("spelling").agg(
        F.sum("frequency").alias("uses")
    )
    return spelling_counts.groupBy(F.lower("spelling").alias("hashtag")).agg(
        F.sum("uses").alias("frequency"),
        F.count("*").alias("spellings"),
        F.max(F.struct("uses", "spelling")).spelling.alias("top_spelling"),
    )


def reconcile_rules(posts: DataFrame) -> DataFrame:
    """Return hashtags whose counts differ between raw, truncated text and cleaned, full text."""
    plain = hashtags(posts).withColumn("full", F.lit(False))
    full = extract_cleaned_hashtags(with_full_text(posts)).withColumn(
        "full", F.lit(True)
    )
    counts = (
        plain.unionByName(full)
        .groupBy("token")
        .agg(
            F.count_if(~F.col("full")).alias("plain_frequency"),
            F.count_if("full").alias("full_frequency"),
        )
    )
    return counts.filter(F.col("plain_frequency") != F.col("full_frequency"))


def resolve_truncated_tokens(posts: DataFrame) -> DataFrame:
    """Count pairs of a truncated `cut_token` and the `whole_token` at its full-text position.

    `whole_token` is null if the full text is missing or does not complete the truncated token.
    """
    truncated_posts = posts.filter(F.col("text").contains(_ELLIPSIS))
    exploded = truncated_posts.select(
        "*", F.posexplode(pieces("text")).alias("piece_no", "cut_token")
    )
    cut_token = F.col("cut_token")
    truncated_tokens = exploded.filter(
        TOKENS.accepts(cut_token) & cut_token.endswith(_ELLIPSIS)
    )

    uses_original_text = (
        F.col("extended_tweet").isNull() & F.col("retweeted_status").isNotNull()
    )
    prefix_offset = F.when(uses_original_text, _REPOST_PREFIX_TOKENS).otherwise(0)
    aligned = truncated_tokens.withColumn(
        "whole", F.get(pieces(full_text()), F.col("piece_no") - prefix_offset)
    )
    whole_token = F.col("whole")
    is_completion = whole_token.startswith(
        F.left(cut_token, F.length(cut_token) - 1)
    ) & ~whole_token.endswith(_ELLIPSIS)
    return count_by(
        aligned, cut_token, F.when(is_completion, whole_token).alias("whole_token")
    )


def _top_contributor(id_col: str) -> Column:
    """Aggregate to the non-null `id_col` value with the most `uses`; ties go to the smallest id."""
    sort_key = F.struct(-F.col("uses"), F.col(id_col).alias("id"), "uses")
    return F.min(F.when(F.col(id_col).isNotNull(), sort_key))


def compute_author_reach(posts: DataFrame) -> DataFrame:
    """Return each hashtag's distinct author count and its top author's share of occurrences."""
    occurrences = hashtags(posts.filter(F.col("user_id").isNotNull()), "user_id")
    per_author = occurrences.groupBy("token", "user_id").agg(F.count("*").alias("uses"))
    return per_author.groupBy("token").agg(
        F.sum("uses").alias("frequency"),
        F.count("*").alias("authors"),
        _top_contributor("user_id").id.alias("top_user_id"),
        (F.max("uses") / F.sum("uses")).alias("top_share"),
    )


def compute_repost_share(posts: DataFrame) -> DataFrame:
    """Split each hashtag's count into originals and reposts, and find the most reposted source."""
    occurrences = hashtags(posts, "retweeted_id")
    per_source = occurrences.groupBy("token", "retweeted_id").agg(
        F.count("*").alias("uses")
    )
    is_repost = F.col("retweeted_id").isNotNull()
    top_source = _top_contributor("retweeted_id")
    return per_source.groupBy("token").agg(
        F.sum(F.when(is_repost, 0).otherwise(F.col("uses"))).alias("own_frequency"),
        F.sum(F.when(is_repost, F.col("uses")).otherwise(0)).alias("repost_frequency"),
        F.count("retweeted_id").alias("sources"),
        top_source.id.alias("top_source_id"),
        F.coalesce(top_source.uses, F.lit(0)).alias("top_source_frequency"),
    )


def extract_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the index of all token occurrences, used to look up posts by token."""
    posts = read_table(spark, data_dir, "posts")
    return write_token_index(posts, new_run_folder(spark, "token_index"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's vocabulary with each token's kind, length, frequency and post count."""
    return count_vocabulary(read_table(spark, data_dir, "posts"))


def folded_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag counts with equivalent spellings merged."""
    return count_normalized_hashtags(read_table(spark, data_dir, "posts"))


def compare_token_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtags whose dashboard count differs from their full-text count."""
    return reconcile_rules(read_table(spark, data_dir, "posts"))


def truncated_token_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spurious tokens created by truncation and the real tokens it undercounts."""
    return resolve_truncated_tokens(read_table(spark, data_dir, "posts"))


def hashtag_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each hashtag is widely used or dominated by one account."""
    return compute_author_reach(read_table(spark, data_dir, "posts"))


def repost_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each hashtag's count comes from reposts, along with its top source."""
    return compute_repost_share(read_table(spark, data_dir, "posts"))
