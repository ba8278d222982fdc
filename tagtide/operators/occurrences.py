"""Extract one row per hashtag or mention from batch or streaming posts and topic records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.json_values import as_string
from tagtide.functions.text import clean_text, full_text
from tagtide.functions.tokens import (
    HASHTAG,
    HASHTAGS,
    HASHTAGS_OF_ANY_LENGTH,
    MENTION,
    TOKENS,
    TokenRule,
    classify_token,
)
from tagtide.functions.wire import decode_utf8
from tagtide.operators.projection import with_parsed_json

# The default topic for each kind of token. Jobs can override these names.
ENVELOPE_TOPICS = {HASHTAG: "hashtag", MENTION: "mention"}


def occurrences(df: DataFrame, rule: TokenRule, *keep: Column | str) -> DataFrame:
    """Return one row per `token` in the `text` column, with the `keep` columns."""
    projected = df.select(*keep, "text")
    return projected.withColumn("token", F.explode(rule.find("text"))).drop("text")


def hashtags(posts: DataFrame, *keep: Column | str) -> DataFrame:
    """Return the `keep` columns and `token` for each hashtag occurrence."""
    return occurrences(posts, HASHTAGS, *keep)


def tokens(posts: DataFrame, *keep: Column | str) -> DataFrame:
    """Return the `keep` columns, `token` and `kind` for each hashtag or mention occurrence."""
    return occurrences(posts, TOKENS, *keep).withColumn("kind", classify_token("token"))


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null creation timestamp."""
    return posts.filter(F.col("ts").isNotNull())


def deduplicate_posts(posts: DataFrame, *keep: Column | str) -> DataFrame:
    """Deduplicate by `post_id`, taking the `keep` columns from the earliest received record."""
    earliest = F.min_by(F.struct(*keep), "received_at").alias("earliest")
    return posts.groupBy("post_id").agg(earliest).select("post_id", "earliest.*")


def select_original_texts(posts: DataFrame) -> DataFrame:
    """Return `post_id`, `lang` and full `text` once per post, excluding reposts as duplicate text."""
    originals = posts.filter(F.col("retweeted_id").isNull())
    return deduplicate_posts(
        originals, "lang", F.coalesce(full_text(), "text").alias("text")
    )


def with_full_text(posts: DataFrame) -> DataFrame:
    """Replace `text` with the untruncated text. Like full-text ingest, drop posts with no author."""
    return posts.filter(F.col("screen_name").isNotNull()).withColumn(
        "text", full_text()
    )


def extract_cleaned_hashtags(df: DataFrame) -> DataFrame:
    """Clean the `text` column and return one `token` row per hashtag of any length."""
    candidates = df.filter(F.col("text").contains("#"))
    return occurrences(
        candidates.select(clean_text("text").alias("text")), HASHTAGS_OF_ANY_LENGTH
    )


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Add the `text` of each envelope; null if the value is invalid UTF-8 or not an envelope."""
    parsed = with_parsed_json(
        records, "text", decode_utf8("record_value"), "struct<text: variant>"
    )
    return parsed.withColumn("text", as_string(F.col("text.text")))


def decode_literals(records: DataFrame) -> DataFrame:
    """Add the decoded `text` of each JSON string literal; null for any other value."""
    parsed = with_parsed_json(records, "text", decode_utf8("record_value"), "variant")
    return parsed.withColumn("text", as_string(F.col("text")))


def envelope_tokens(
    records: DataFrame, *keep: Column | str, topics: Mapping[str, str] = ENVELOPE_TOPICS
) -> DataFrame:
    """Return the `keep` columns, `token` and `kind` for each token whose kind matches its topic.

    This avoids double-counting a text that is published to both topics.
    """
    envelopes = decode_envelopes(records.filter(F.col("topic").isin(*topics.values())))
    topic_by_kind = F.create_map(
        *[F.lit(name) for entry in topics.items() for name in entry]
    )
    token_df = tokens(envelopes, *keep, F.col("topic").alias("_topic"))
    return token_df.filter(topic_by_kind[F.col("kind")] == F.col("_topic")).drop(
        "_topic"
    )


def literal_hashtags(
    records: DataFrame, *keep: Column | str, decode: bool = True
) -> DataFrame:
    """Return the `keep` columns and `token` per hashtag of any length in string literal records.

    With `decode=False` the quotes remain in the text, so a leading hashtag is missed and a
    trailing one includes the closing quote.
    """
    if decode:
        texts = decode_literals(records)
    else:
        texts = records.withColumn("text", decode_utf8("record_value"))
    return occurrences(texts, HASHTAGS_OF_ANY_LENGTH, *keep)
