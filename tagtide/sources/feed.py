"""The raw feed: one JSON message per row, in a `payload` column.

Two readers extract posts from it. The plain reader requires the top-level text. The full reader
requires an author and the untruncated text, selected by which keys are present, with no fallback.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.json_values import (
    has_key,
    integer_at,
    is_object,
    number_at,
    string_at,
    utc_time_at,
)
from tagtide.functions.wire import decode_utf8
from tagtide.operators.projection import with_computed, with_parsed_payload
from tagtide.sources.catalog import create_file_stream_reader

MALFORMED = "malformed"
NO_AUTHOR = "no_author"
NO_TEXT = "no_text"


def stream_json_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream text files in a landing directory as feed messages, one raw message per line.

    Lines have no id of their own, so `message_id` is a hash of the file path and line position.
    """

    def add_line_numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines_read: Counter[int] = Counter()
        for batch in batches:
            by_split = batch.groupby("part")
            yield batch.assign(
                line_no=batch["part"].map(lines_read) + by_split.cumcount()
            )
            lines_read.update(by_split.size().to_dict())

    # Each file split is read sequentially by a single task.
    lines = (
        create_file_stream_reader(spark)
        .text(landing_dir)
        .select(
            F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "part"
            ),
            F.unix_micros("_metadata.file_modification_time").alias("landed"),
            F.col("value").cast("binary").alias("line"),
        )
    )
    schema = "part bigint, landed bigint, line binary, line_no bigint"
    return lines.mapInPandas(add_line_numbers, schema).select(
        F.xxhash64("part", "line_no").alias("message_id"),
        F.timestamp_micros("landed").alias("received_at"),
        F.col("line").cast("string").alias("payload"),
    )


def topic_messages(records: DataFrame) -> DataFrame:
    """Convert raw topic records to feed messages.

    `message_id` is the key if it is a decimal integer, else a hash of topic, partition and offset.
    """
    position_hash = F.xxhash64("topic", "partition_no", "offset_no")
    return records.select(
        F.coalesce(decode_utf8("record_key").try_cast("long"), position_hash).alias(
            "message_id"
        ),
        F.col("sent_at").alias("received_at"),
        decode_utf8("record_value").alias("payload"),
    )


def to_post_struct(document: Column) -> Column:
    """Convert a parsed message to a struct with all archive columns except `received_at`.

    A field of the wrong type is null. A nested struct is null only if its key is absent.
    """

    def build_extended_tweet(path: str) -> Column:
        body = F.struct(string_at(document, f"{path}.full_text").alias("full_text"))
        return F.when(has_key(document, path), body).alias("extended_tweet")

    retweeted_status = F.struct(
        string_at(document, "retweeted_status.text").alias("text"),
        build_extended_tweet("retweeted_status.extended_tweet"),
    )
    return F.struct(
        integer_at(document, "post_id").alias("post_id"),
        utc_time_at(document, "ts").alias("ts"),
        integer_at(document, "user.id").alias("user_id"),
        string_at(document, "user.screen_name").alias("screen_name"),
        string_at(document, "lang").alias("lang"),
        number_at(document, "lon").alias("lon"),
        number_at(document, "lat").alias("lat"),
        string_at(document, "text").alias("text"),
        build_extended_tweet("extended_tweet"),
        integer_at(document, "retweeted_status.post_id").alias("retweeted_id"),
        F.when(has_key(document, "retweeted_status"), retweeted_status).alias(
            "retweeted_status"
        ),
    )


def _top_level_text(document: Column) -> Column:
    return string_at(document, "text")


def _full_text(document: Column) -> Column:
    extended_path = "extended_tweet"
    original_path = "retweeted_status"
    original_extended_path = f"{original_path}.{extended_path}"
    return (
        F.when(
            has_key(document, extended_path),
            string_at(document, f"{extended_path}.full_text"),
        )
        .when(
            has_key(document, original_extended_path),
            string_at(document, f"{original_extended_path}.full_text"),
        )
        .when(
            has_key(document, original_path),
            string_at(document, f"{original_path}.text"),
        )
        .otherwise(_top_level_text(document))
    )


@dataclass(frozen=True)
class FeedReader:
    """A strategy for extracting a post's text from a parsed message."""

    name: str
    text: Callable[[Column], Column]
    needs_author: bool

    def reject_reason(self, document: Column, text: Column) -> Column:
        """Return the first rejection reason for a message and its extracted `text`, or null."""
        reason = F.when(~is_object(document), MALFORMED)
        if self.needs_author:
            reason = reason.when(~has_key(document, "user.screen_name"), NO_AUTHOR)
        return reason.when(text.isNull(), NO_TEXT)

    def read(self, messages: DataFrame) -> DataFrame:
        """Add `text`, `screen_name`, `lang`, `lon`, `lat` and `reason` (null if accepted).

        Messages that come from `with_parsed_payload` are not parsed again.
        """
        document = F.col("document")
        parsed = (
            messages
            if "document" in messages.columns
            else with_parsed_payload(messages)
        )
        with_text = with_computed(parsed, text=self.text(document))
        return with_text.select(
            *messages.columns,
            "text",
            string_at(document, "user.screen_name").alias("screen_name"),
            string_at(document, "lang").alias("lang"),
            number_at(document, "lon").alias("lon"),
            number_at(document, "lat").alias("lat"),
            self.reject_reason(document, F.col("text")).alias("reason"),
        )


PLAIN_READER = FeedReader("plain", _top_level_text, needs_author=False)
FULL_READER = FeedReader("full", _full_text, needs_author=True)
