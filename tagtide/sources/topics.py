"""Kafka and file-based topics with a common interface and record schema."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.catalog import RECORD_SCHEMA, create_file_stream_reader
from tagtide.sources.folders import FileSystem
from tagtide.sources.tables import Table


def as_records(
    df: DataFrame,
    value: Column,
    key: Column | None = None,
    identity: Column | None = None,
) -> DataFrame:
    """Project `df` to the binary `record_key` and `record_value` columns that `publish` expects.

    `identity` must be unique within a batch and stable across retries.
    """
    return df.select(
        F.lit(key).cast("string").cast("binary").alias("record_key"),
        value.cast("string").cast("binary").alias("record_value"),
        F.lit(identity).cast("string").alias("identity"),
    )


class Topics(Protocol):
    """Named logs of binary records, read with the columns of `RECORD_SCHEMA`."""

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Return all records currently in the topics."""

    def stream(self, topics: Sequence[str], tolerate_loss: bool = False) -> DataFrame:
        """Stream from the earliest offsets; with `tolerate_loss`, skip missing records."""

    def publish(
        self, topic: str, records: DataFrame, label: str, ordered: bool = False
    ) -> None:
        """Append one batch, identified by `label` across retries.

        `ordered` writes records to partition 0 in input order, for small batches like leaderboards.
        """


class FileTopics:
    """Topics as Parquet directories under `root`, with atomic, exactly-once batch writes.

    A topic has a single producer. Each write task maps to a partition, and offsets increase
    across batches but are not consecutive.
    """

    # Spark numbers the rows of a task in the low 33 bits of `monotonically_increasing_id`.
    _OFFSETS_PER_BATCH = 2**33

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._logs: dict[str, Table] = {}

    def _log(self, topic: str) -> Table:
        if topic not in self._logs:
            self._logs[topic] = Table(self.spark, f"{self.root}/{topic}", RECORD_SCHEMA)
        return self._logs[topic]

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Return all records currently in the topics."""
        return reduce(
            DataFrame.unionByName, [self._log(topic).read() for topic in topics]
        )

    def labels(self, topic: str) -> list[str]:
        """List the labels of a topic's batches, oldest first."""
        return self._log(topic).labels()

    def batch(self, topic: str, label: str) -> DataFrame:
        """Return the records that were published under a label."""
        return self._log(topic).read_commit(label)

    def last_batch(self, topic: str) -> DataFrame:
        """Return the records of the most recently published batch."""
        return self._log(topic).read_last_commit()

    def stream(self, topics: Sequence[str], tolerate_loss: bool = False) -> DataFrame:
        """Stream from the earliest offsets, even if nothing has been published yet."""
        reader = create_file_stream_reader(self.spark, tolerate_loss).option(
            "recursiveFileLookup", True
        )
        fs = FileSystem(self.spark, self.root)
        streams = []
        for topic in dict.fromkeys(topics):
            fs.make(f"{self.root}/{topic}")
            streams.append(reader.schema(RECORD_SCHEMA).parquet(f"{self.root}/{topic}"))
        return reduce(DataFrame.unionByName, streams)

    def publish(
        self, topic: str, records: DataFrame, label: str, ordered: bool = False
    ) -> None:
        """Append one batch, unless its label is already committed to the topic."""
        topic_log = self._log(topic)
        base_offset = topic_log.next_number() * self._OFFSETS_PER_BATCH
        row_index = F.monotonically_increasing_id() % self._OFFSETS_PER_BATCH
        with_metadata = (records.coalesce(1) if ordered else records).withColumns(
            {
                "topic": F.lit(topic),
                "partition_no": F.spark_partition_id().cast("long"),
                "offset_no": row_index + base_offset,
                "sent_at": F.current_timestamp(),
            }
        )
        topic_log.append(with_metadata, label)


class KafkaTopics:
    """Topics on a Kafka cluster, accessed through Spark's `spark-sql-kafka-0-10` connector.

    `options` are passed through to the connector. Kafka writes are at-least-once, so every record
    carries an id header that reads deduplicate on. A stream keeps the ids in state indefinitely,
    or for `retry_window` (e.g. "1 day"). The window is also a watermark delay: records that lag
    newer ones by more than that are dropped as late, so make it longer than any backlog.
    """

    FORMAT = "kafka"
    ID_HEADER = "record_id"
    _RECORDS_PER_CORE = 2_000_000

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
        retry_window: str | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        self.retry_window = retry_window

    def _as_log(self, kafka_df: DataFrame) -> DataFrame:
        header_id = F.get(
            F.filter("headers", lambda header: header.key == self.ID_HEADER), 0
        ).value
        # Records from other producers have no id header, so fall back to offset and partition.
        record_id = F.coalesce(
            header_id.cast("string"), F.concat_ws("@", "offset", "partition")
        )
        records = kafka_df.select(
            F.col("offset").alias("offset_no"),
            "topic",
            F.col("partition").cast("long").alias("partition_no"),
            F.col("timestamp").alias("sent_at"),
            F.col("key").alias("record_key"),
            F.col("value").alias("record_value"),
            record_id.alias("record_id"),
        )
        dedup_keys = ["topic", "record_id"]
        if records.isStreaming and self.retry_window:
            watermarked = records.withWatermark("sent_at", self.retry_window)
            return watermarked.dropDuplicatesWithinWatermark(dedup_keys).drop(
                "record_id"
            )
        return records.dropDuplicates(dedup_keys).drop("record_id")

    def _subscription(self, topics: Sequence[str]) -> dict[str, str]:
        # Without `minPartitions`, a topic with one hot partition would be parsed by a single task.
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        defaults = {"startingOffsets": "earliest", "minPartitions": min_partitions}
        return {
            **defaults,
            **self.options,
            "includeHeaders": "true",
            "subscribe": ",".join(topics),
        }

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Return all records currently in the topics."""
        return self._as_log(
            self.spark.read.load(format=self.FORMAT, **self._subscription(topics))
        )

    def stream(self, topics: Sequence[str], tolerate_loss: bool = False) -> DataFrame:
        """Stream in size-limited micro-batches; with `tolerate_loss`, skip expired offsets."""
        cores = self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.options(
            failOnDataLoss=not tolerate_loss,
            maxOffsetsPerTrigger=self._RECORDS_PER_CORE * cores,
        )
        return self._as_log(
            reader.load(format=self.FORMAT, **self._subscription(topics))
        )

    def publish(
        self, topic: str, records: DataFrame, label: str, ordered: bool = False
    ) -> None:
        """Append one batch. Record ids combine `label` with `identity`, or row position if null."""
        if ordered:
            records = records.coalesce(1).withColumn("partition", F.lit(0))
        # The content hash prevents id collisions when a retry reorders the records.
        fallback_id = F.concat_ws(
            "/", "place", F.xxhash64("record_key", "record_value")
        )
        record_id = F.concat(
            F.lit(f"{label}/"), F.coalesce("identity", fallback_id)
        ).cast("binary")
        header = F.struct(F.lit(self.ID_HEADER).alias("key"), record_id.alias("value"))
        kafka_df = (
            records.withColumn("place", F.monotonically_increasing_id())
            .withColumn("headers", F.array(header))
            .withColumnsRenamed({"record_key": "key", "record_value": "value"})
            .drop("place", "identity")
        )
        kafka_df.write.save(
            format=self.FORMAT, mode="append", topic=topic, **self.options
        )
