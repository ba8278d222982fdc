"""Parsing, validation and data quality metrics for the raw landed feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import utc_date, utc_hour
from tagtide.functions.json_values import (
    DOCUMENT_TYPE,
    integer_at,
    is_object,
    json_type,
    string_at,
)
from tagtide.functions.tokens import HASHTAG, TOKEN_PREFIXES, MENTION, is_routed_as
from tagtide.operators.joins import lookup_join
from tagtide.operators.ordered import number_rows
from tagtide.operators.projection import with_computed, with_parsed_payload
from tagtide.sources.catalog import read_table
from tagtide.sources.feed import (
    FULL_READER,
    MALFORMED,
    NO_TEXT,
    PLAIN_READER,
    to_post_struct,
)
from tagtide.sources.tables import QuarantineSplit, save, save_with_quarantine
from tagtide.workspace import cached, materialize_with_metrics, new_run_folder


def write_typed_feed(messages: DataFrame, path: str) -> QuarantineSplit:
    """Write the feed's JSON objects as typed rows, and quarantine all other messages.

    A field of the wrong type becomes null without affecting the others.
    """
    document = F.col("document")
    extended_tweet = F.col("post.extended_tweet")
    retweeted_status = F.col("post.retweeted_status")
    parsed = with_computed(
        with_parsed_payload(messages), post=to_post_struct(document)
    ).select(
        "message_id",
        *[
            f"post.{name}"
            for name in ("post_id", "ts", "screen_name", "lang", "lon", "lat")
        ],
        "post.text",
        extended_tweet.full_text.alias("full_text"),
        retweeted_status.text.alias("repost_text"),
        retweeted_status.extended_tweet.full_text.alias("repost_full_text"),
        extended_tweet.isNotNull().alias("has_extended"),
        retweeted_status.isNotNull().alias("has_repost"),
        F.when(~is_object(document), F.struct(*messages.columns)).alias("rejected"),
    )
    return save_with_quarantine(parsed, path)


def find_rejects(messages: DataFrame) -> DataFrame:
    """List each message rejected by the plain or full `reader`, with the `reason`."""
    document = F.col("document")
    validation_results = [
        F.struct(
            F.lit(reader.name).alias("reader"),
            reader.reject_reason(document, reader.text(document)).alias("reason"),
        )
        for reader in (PLAIN_READER, FULL_READER)
    ]
    validated = with_parsed_payload(messages).select(
        "message_id", F.inline(F.array(*validation_results)), "payload"
    )
    return validated.filter(F.col("reason").isNotNull())


def write_rejects(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the output of `find_rejects`, and return it."""
    return save(find_rejects(messages), path)


def find_forwarding_milestones(messages: DataFrame, interval: int = 100) -> DataFrame:
    """Find the messages at which each topic's post count reaches a multiple of `interval`."""
    routes = F.array(*[F.when(is_routed_as(kind), kind) for kind in TOKEN_PREFIXES])
    routed = PLAIN_READER.read(messages).select(
        F.explode(routes).alias("topic"), "message_id", "received_at"
    )
    # Range partitioning reads its input twice, so cache it to avoid parsing the feed again.
    with cached(routed.filter(F.col("topic").isNotNull())) as forwarded:
        numbered = number_rows(forwarded, ["topic"], ["received_at", "message_id"])
    return numbered.filter(F.col("row_no") % interval == 0).select(
        "topic", F.col("row_no").alias("milestone"), "message_id", "received_at"
    )


def compute_hourly_health(messages: DataFrame) -> DataFrame:
    """Count each hour's messages by outcome, along with duplicates of earlier payloads."""
    is_accepted = F.col("reason").isNull()
    # Payloads are compared by SHA-256, and duplicates within an hour are aggregated before the
    # shuffle, so a window partition has at most a few rows per hour even for a hot key.
    outcomes = PLAIN_READER.read(messages).select(
        F.when(is_accepted, F.unhex(F.sha2("payload", 256))).alias("digest"),
        utc_hour("received_at").alias("hour_start"),
        "reason",
        *[is_routed_as(kind).alias(kind) for kind in TOKEN_PREFIXES],
    )
    counts = outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("copies"))
    first_hour = F.min("hour_start").over(Window.partitionBy("digest"))
    flagged = counts.withColumn(
        "is_first", is_accepted & (F.col("hour_start") == first_hour)
    )

    def count_messages(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return flagged.groupBy("hour_start").agg(
        F.sum("copies").alias("messages"),
        count_messages(F.col("reason") == MALFORMED).alias("malformed"),
        count_messages(F.col("reason") == NO_TEXT).alias("no_text"),
        count_messages(is_accepted).alias("accepted"),
        count_messages(F.col(HASHTAG)).alias("to_hashtag"),
        count_messages(F.col(MENTION)).alias("to_mention"),
        count_messages(~F.col(HASHTAG) & ~F.col(MENTION)).alias("to_neither"),
        (count_messages(is_accepted) - F.count_if("is_first")).alias("repeats"),
    )


def count_withheld_per_hour(messages: DataFrame) -> DataFrame:
    """Count rate limit notices, the posts they report as withheld, and delivered posts per hour.

    `withheld_share` is the hourly fraction of posts withheld; `share_to_date` is cumulative.
    """
    document = F.col("document")
    track = F.col("track")
    parsed = with_computed(
        with_parsed_payload(messages),
        track=integer_at(document, "limit.track"),
        is_post=string_at(document, "text").isNotNull(),
    )
    notices_and_posts = parsed.filter((track >= 0) | F.col("is_post"))
    hourly = notices_and_posts.groupBy(utc_hour("received_at").alias("hour_start")).agg(
        F.count_if(track >= 0).alias("notices"),
        F.count_if("is_post").alias("delivered"),
        F.sum(F.greatest(track, F.lit(0))).alias("withheld"),
    )
    # The unpartitioned window stays small because its input has only one row per hour.
    cumulative_window = Window.orderBy("hour_start")
    withheld = F.col("withheld").cast("double")
    total_posts = withheld + F.col("delivered")
    return hourly.withColumns(
        {
            "withheld_share": F.try_divide(withheld, total_posts),
            "share_to_date": F.try_divide(
                F.sum(withheld).over(cumulative_window),
                F.sum(total_posts).over(cumulative_window),
            ),
        }
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count each day's JSON objects by the `path` and `json_type` of their fields, at any depth.

    Paths are JSON pointers, and arrays are not traversed. The feed is parsed once. Each later pass
    expands only the nested objects by one level, parsing identical objects once.
    """
    objects = (
        with_parsed_payload(messages)
        .filter(is_object(F.col("document")))
        .select(
            utc_date("received_at").alias("day"),
            F.lit("").alias("path"),
            "document",
            F.lit(1).alias("messages"),
        )
    )
    # Append a sentinel entry with a null key to each message to count the day's total rows.
    entries = F.array_append(F.map_entries("document"), F.lit(None))
    escaped_key = F.replace(
        F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    levels, pending_count = [], 1
    while pending_count:
        fields = objects.select(
            "day", "path", "messages", F.inline(entries)
        ).withColumns(
            {
                "path": F.concat("path", F.lit("/"), escaped_key),
                "json_type": json_type(F.col("value")),
            }
        )
        nested_json = F.when(F.col("json_type") == "object", F.to_json("value")).alias(
            "nested"
        )
        grouped_fields = fields.groupBy("day", "path", "json_type", nested_json)
        level, metrics = materialize_with_metrics(
            grouped_fields.agg(F.sum("messages").alias("messages")),
            nested=F.count("nested"),
        )
        levels.append(level)
        objects = level.dropna(subset="nested").withColumn(
            "document", F.parse_json("nested").cast(DOCUMENT_TYPE)
        )
        entries = F.map_entries("document")
        pending_count = metrics["nested"]

    grouped_levels = reduce(DataFrame.union, levels).groupBy("day", "path", "json_type")
    profile = grouped_levels.agg(F.sum("messages").alias("messages")).dropna(
        subset="path"
    )
    day_totals = (
        levels[0]
        .filter("path IS NULL")
        .select("day", F.col("messages").alias("day_total"))
    )
    first_seen = profile.groupBy("path", "json_type").agg(
        F.min("day").alias("first_day")
    )
    share = (F.col("messages") / F.col("day_total")).alias("message_share")
    return lookup_join(
        profile.join(first_seen, ["path", "json_type"]), day_totals, ["day"]
    ).select("day", "path", "json_type", "messages", share, "first_day")


def json_parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the raw feed as a typed table that distinguishes missing keys from nulls."""
    messages = read_table(spark, data_dir, "feed_messages")
    return write_typed_feed(messages, new_run_folder(spark, "typed_feed")).accepted


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages rejected by either ingest job, with the reason."""
    messages = read_table(spark, data_dir, "feed_messages")
    return write_rejects(messages, new_run_folder(spark, "rejects"))


def progress_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hundredth post forwarded to each topic, with its arrival time."""
    return find_forwarding_milestones(read_table(spark, data_dir, "feed_messages"))


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of received, rejected, duplicate and routed messages."""
    return compute_hourly_health(read_table(spark, data_dir, "feed_messages"))


def feed_withheld_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of delivered posts and posts the feed reports as withheld."""
    return count_withheld_per_hour(read_table(spark, data_dir, "feed_messages"))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each day's fields and JSON types, with first-seen dates, to detect schema drift."""
    return profile_fields(read_table(spark, data_dir, "feed_messages"))
