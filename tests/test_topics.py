"""Test the file and Kafka topic transports. The Kafka tests use a fake connector."""

import json
import pickle
import time
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tagtide.functions.wire import encode_envelope
from tagtide.sources.catalog import RECORD_SCHEMA
from tagtide.sources.folders import FileSystem
from tagtide.sources.topics import FileTopics, KafkaTopics, as_records
from tagtide.streaming.totals import RunningTotals
from tests.support import rows_of


def make_numbered_records(spark, start, end):
    return as_records(spark.range(start, end), F.col("id"), key=F.lit("é"))


def test_file_topics_preserve_order_and_deduplicate_retries(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path))
    for label, start in [("z", 0), ("a", 3), ("a", 6)]:
        topics.publish(
            "one", make_numbered_records(spark, start, start + 3), label, ordered=True
        )
    topics.publish("two", make_numbered_records(spark, 0, 100), "a")

    records = topics.read(["one"]).orderBy("offset_no").collect()
    assert [int(row.record_value) for row in records] == list(range(6))
    assert {(row.topic, row.partition_no, row.record_key) for row in records} == {
        ("one", 0, "é".encode())
    }
    assert topics.last_batch("one").count() == 3
    offsets_df = topics.read(["one", "two", "unused"]).select(
        "topic", "partition_no", "offset_no"
    )
    assert len(set(rows_of(offsets_df))) == 106


def test_publish_does_not_list_previous_batches(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path))
    topics.publish("one", make_numbered_records(spark, 0, 1), "a")
    with patch.object(FileSystem, "_glob", side_effect=AssertionError("listed")):
        topics.publish("one", make_numbered_records(spark, 1, 2), "b")
    assert topics.labels("one") == ["a", "b"]


def make_fake_kafka_connector(storage_dir: Path):
    """Build a data source with Kafka's schema that saves its records and latest options to disk."""

    def load_records(options):
        (storage_dir / "options.json").write_text(json.dumps(options))
        files = sorted(storage_dir.glob("*.sent"))
        rows = [row for file in files for row in pickle.loads(file.read_bytes())]
        sent_at = datetime(2024, 1, 1, tzinfo=UTC)
        return [
            (*row[:4], 2**40 + index, sent_at, row[4]) for index, row in enumerate(rows)
        ]

    class FakeKafkaReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield from load_records(self.options)

        def write(self, iterator):
            topic = self.options["topic"]
            rows = [
                (
                    row.key,
                    row.value,
                    topic,
                    row.asDict().get("partition", 3),
                    row.headers,
                )
                for row in iterator
            ]
            (storage_dir / f"{time.time_ns()}.sent").write_bytes(pickle.dumps(rows))
            return WriterCommitMessage()

    class FakeKafkaStreamReader(DataSourceStreamReader):
        def __init__(self, options):
            self.options = dict(options)

        def initialOffset(self):
            return {"place": 0}

        def latestOffset(self):
            return {"place": len(load_records(self.options))}

        def partitions(self, start, end):
            return [InputPartition(slice(start["place"], end["place"]))]

        def read(self, partition):
            yield from load_records(self.options)[partition.value]

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            headers_ddl = ", headers array<struct<key: string, value: binary>>"
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                f"timestamp timestamp{headers_ddl if self.options.get('includeHeaders') else ''}"
            )

        def reader(self, schema):
            return FakeKafkaReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaReaderWriter(self.options)

        def streamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

    return FakeKafkaDataSource


@pytest.fixture
def kafka(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KafkaTopics, "FORMAT", "stand_in")
    spark.dataSource.register(make_fake_kafka_connector(tmp_path))
    return KafkaTopics(spark, "broker.example:9092")


def test_kafka_topics_map_options_and_columns(spark, tmp_path, kafka):
    for _ in range(2):
        kafka.publish("one", make_numbered_records(spark, 0, 2), "label", ordered=True)
    records_df = kafka.read(["one", "two"]).drop("sent_at")
    assert rows_of(records_df) == [
        (2**40 + n, "one", 0, "é".encode(), b"%d" % n) for n in (0, 1)
    ]
    options = json.loads((tmp_path / "options.json").read_text())
    assert options["subscribe"] == "one,two"
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"


@pytest.mark.parametrize("retry_window", [None, "1 day"])
def test_kafka_stream_deduplicates_republished_batches(
    spark, tmp_path, kafka, retry_window
):
    kafka.retry_window = retry_window
    stream_df = kafka.stream(["hashtag"], tolerate_loss=True)
    assert (
        stream_df.schema.simpleString()
        == StructType.fromDDL(RECORD_SCHEMA).simpleString()
    )
    same_payload_df = as_records(
        spark.range(0, 2, 1, 1), encode_envelope(F.lit("#aa")), identity=F.col("id")
    )
    for labels, expected_total in [(["a"], 2), (["a", "b"], 4)]:
        for label in labels:
            kafka.publish("hashtag", same_payload_df, label)
        totals_df = (
            RunningTotals(spark, str(tmp_path / "job")).catch_up(stream_df).result()
        )
        assert rows_of(totals_df) == [("hashtag", "#aa", expected_total)]
    options = json.loads((tmp_path / "options.json").read_text())
    assert (
        options["failondataloss"] == "false"
        and int(options["maxoffsetspertrigger"]) > 0
    )
