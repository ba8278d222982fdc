"""Ingest jobs that validate raw feed messages, filter by subscription and publish to topics."""

import logging
from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import (
    DASHBOARD_SUBSCRIPTION,
    FULL_TEXT_SUBSCRIPTION,
    RAW_TOPIC,
    TEXT_TOPIC,
    UNFILTERED_SUBSCRIPTION,
)
from tagtide.functions.text import clean_text
from tagtide.functions.tokens import is_routed_as
from tagtide.functions.wire import encode_envelope, encode_literal
from tagtide.operators.matching import Subscription
from tagtide.operators.occurrences import (
    ENVELOPE_TOPICS,
    decode_envelopes,
    decode_literals,
)
from tagtide.operators.projection import with_computed, with_parsed_payload
from tagtide.sources.catalog import SCHEMAS, read_table, stream_table
from tagtide.sources.feed import FULL_READER, PLAIN_READER, FeedReader, topic_messages
from tagtide.sources.tables import RollupTable, Table
from tagtide.sources.topics import FileTopics, Topics, as_records
from tagtide.streaming.job import StreamJob
from tagtide.workspace import cached, new_run_folder

log = logging.getLogger(__name__)

REJECT_SCHEMA = f"{SCHEMAS['feed_messages']}, reason string"

MILESTONE_INTERVAL = 100


def publish_messages(
    topics: Topics, messages: DataFrame, label: str, topic: str = RAW_TOPIC
) -> None:
    """Publish landed messages unchanged to a raw topic, keyed by `message_id`."""
    message_id = F.col("message_id")
    topics.publish(
        topic, as_records(messages, F.col("payload"), message_id, message_id), label
    )


class Ingest(StreamJob):
    """Parses each message once, records rejects and forwards posts matching the subscription.

    If `keyed` is true, published records are keyed by `message_id`.
    """

    reader: FeedReader
    streams_through = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        subscription: Subscription,
        keyed: bool = False,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.subscription = subscription
        self.keyed = keyed
        self.rejects = Table(spark, f"{folder}/rejects", REJECT_SCHEMA)
        self._reason, self._text = (
            f"{self.reader.name}_reason",
            f"{self.reader.name}_text",
        )

    @abstractmethod
    def forward(self, posts: DataFrame, label: str) -> None:
        """Publish one batch of posts that match the subscription."""

    def prepare(self, text: Column) -> Column:
        """Transform a matching post's text before it is passed to `forward`."""
        return text

    def plan(self, source: DataFrame, *other_jobs: "Ingest") -> DataFrame:
        """Validate and filter messages. `other_jobs` with distinct readers can share the pass."""
        jobs = (self, *other_jobs)
        rows = with_parsed_payload(source)
        for job in jobs:
            rows = job._screen(rows)
        reasons = [job._reason for job in jobs]
        texts = [job._text for job in jobs]
        is_rejected = F.coalesce(*reasons).isNotNull()
        output = rows.filter(is_rejected | F.coalesce(*texts).isNotNull())
        payload = F.when(is_rejected, F.col("payload")).alias("payload")
        return output.select(
            "message_id", "received_at", payload, "screen_name", *reasons, *texts
        )

    def write_batch(self, rows: DataFrame, label: str) -> None:
        job_rows = rows.withColumnsRenamed({self._reason: "reason", self._text: "text"})
        self.rejects.append(job_rows.filter(F.col("reason").isNotNull()), label)
        self.forward(job_rows.filter(F.col("text").isNotNull()), label)

    def _screen(self, parsed: DataFrame) -> DataFrame:
        """Add `screen_name` and this job's rejection reason and output text columns."""
        extracted = self.reader.read(parsed.drop("screen_name"))
        should_forward = F.col("reason").isNull() & self.subscription.matches()
        text = F.when(should_forward, self.prepare(F.col("text")))
        validated = with_computed(
            extracted, **{self._reason: F.col("reason"), self._text: text}
        )
        return validated.drop("text", "lang", "lon", "lat", "reason")

    def _publish(self, topic: str, posts: DataFrame, value: Column, label: str) -> None:
        message_id = F.col("message_id")
        records = as_records(
            posts, value, message_id if self.keyed else None, message_id
        )
        self.topics.publish(topic, records, label)


class EnvelopeIngest(Ingest):
    """Publishes each post's raw text to the topic for every token prefix it contains.

    `routes` maps token kinds to topics. The `forwarded` table counts posts per topic, and
    progress is logged every 100 posts per topic.
    """

    reader = PLAIN_READER

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        subscription: Subscription = DASHBOARD_SUBSCRIPTION,
        routes: Mapping[str, str] = ENVELOPE_TOPICS,
        keyed: bool = False,
    ):
        super().__init__(spark, folder, topics, subscription, keyed)
        if len(set(routes.values())) < len(routes):
            raise ValueError("Each kind of token needs a topic of its own.")
        self.routes = dict(routes)
        self.forwarded = RollupTable(
            spark, f"{folder}/forwarded", "topic string, posts bigint", {"posts": F.sum}
        )

    def forward(self, posts: DataFrame, label: str) -> None:
        envelope = encode_envelope(F.col("text"))
        stack_args = []
        for kind, topic in self.routes.items():
            self._publish(topic, posts.filter(is_routed_as(kind)), envelope, label)
            stack_args += [F.lit(topic), F.count_if(is_routed_as(kind))]
        per_topic = posts.select(
            F.stack(F.lit(len(self.routes)), *stack_args).alias("topic", "posts")
        )
        with cached(per_topic.filter(F.col("posts") > 0)) as counts:
            if log.isEnabledFor(logging.INFO) and not self.forwarded.has(label):
                self._log_milestones(counts)
            self.forwarded.append(counts, label)

    def _log_milestones(self, counts: DataFrame) -> None:
        totals = dict(self.forwarded.read().collect())
        for topic, added in sorted(counts.collect()):
            old_total = totals.get(topic, 0)
            next_milestone = (
                old_total - old_total % MILESTONE_INTERVAL + MILESTONE_INTERVAL
            )
            for milestone in range(
                next_milestone, old_total + added + 1, MILESTONE_INTERVAL
            ):
                log.info("%d posts forwarded to %s", milestone, topic)

    def result(self) -> DataFrame:
        """Return the `topic` and decoded `text` of every record in the output topics."""
        records = self.topics.read(list(self.routes.values()))
        return decode_envelopes(records).select("topic", "text")


class CleanTextIngest(Ingest):
    """Cleans and publishes each post's full text, and appends it to the `audit` table."""

    reader = FULL_READER

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        subscription: Subscription = FULL_TEXT_SUBSCRIPTION,
        topic: str = TEXT_TOPIC,
        keyed: bool = False,
    ):
        super().__init__(spark, folder, topics, subscription, keyed)
        self.topic = topic
        self.audit = Table(
            spark,
            f"{folder}/audit",
            "message_id bigint, screen_name string, clean_text string",
        )

    def prepare(self, text: Column) -> Column:
        return clean_text(text)

    def forward(self, posts: DataFrame, label: str) -> None:
        cleaned = posts.withColumnRenamed("text", "clean_text")
        self.audit.append(cleaned, label)
        self._publish(self.topic, cleaned, encode_literal(F.col("clean_text")), label)

    def result(self) -> DataFrame:
        """Return the audit table."""
        return self.audit.read()


class UnifiedIngest(StreamJob):
    """Deduplicates one message stream and publishes it to the hashtag, mention and text topics.

    Spark's state store retains every `message_id`, so deduplication holds across batches and
    restarts. The `routing` and `cleaning` sub-jobs share one parse of each message but keep
    their own rejects and counts.
    """

    streams_through = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        subscription: Subscription = UNFILTERED_SUBSCRIPTION,
        routes: Mapping[str, str] = ENVELOPE_TOPICS,
        text_topic: str = TEXT_TOPIC,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.routing = EnvelopeIngest(
            spark, f"{folder}/routing", topics, subscription, routes, keyed=True
        )
        self.cleaning = CleanTextIngest(
            spark, f"{folder}/cleaning", topics, subscription, text_topic, keyed=True
        )

    def plan(self, source: DataFrame) -> DataFrame:
        return self.routing.plan(source.dropDuplicates(["message_id"]), self.cleaning)

    def write_batch(self, rows: DataFrame, label: str) -> None:
        for job in (self.routing, self.cleaning):
            job.write_batch(rows, label)

    def result(self) -> DataFrame:
        """Return the `topic`, `message_id` and decoded `text` of records in all three topics."""
        envelopes = decode_envelopes(
            self.topics.read(list(self.routing.routes.values()))
        )
        literals = decode_literals(self.topics.read([self.cleaning.topic]))
        message_id = (
            F.col("record_key").cast("string").try_cast("long").alias("message_id")
        )
        return envelopes.unionByName(literals).select("topic", message_id, "text")


def ingest_route_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route matching posts to the hashtag and mention topics and return the published texts."""
    folder = new_run_folder(spark, "envelope_ingest")
    job = EnvelopeIngest(spark, folder, FileTopics(spark, f"{folder}/topics"))
    return job.catch_up(stream_table(spark, data_dir, "feed_messages")).result()


def ingest_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full-text ingest and return the audit table of post authors and cleaned text."""
    folder = new_run_folder(spark, "clean_text_ingest")
    job = CleanTextIngest(spark, folder, FileTopics(spark, f"{folder}/topics"))
    return job.catch_up(stream_table(spark, data_dir, "feed_messages")).result()


def ingest_feed_topic(
    spark: SparkSession, data_dir: str, num_copies: int = 2
) -> DataFrame:
    """Ingest a raw topic with duplicate messages and return records from all three text topics."""
    folder = new_run_folder(spark, "whole_ingest")
    topics = FileTopics(spark, f"{folder}/topics")
    messages = read_table(spark, data_dir, "feed_messages")
    for copy_index in range(num_copies):
        publish_messages(topics, messages, f"send-{copy_index}")
    raw = topic_messages(topics.stream([RAW_TOPIC]))
    return UnifiedIngest(spark, folder, topics).catch_up(raw).result()
