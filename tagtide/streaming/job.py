"""Base class for streaming jobs, handling the job folder, checkpoint, trigger and batch labels."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.sources.folders import FileSystem
from tagtide.sources.tables import create_empty_df
from tagtide.workspace import cached, is_local_mode, get_shuffle_partitions

# Per-token state outgrows the heap. RocksDB keeps it on disk, and changelog checkpointing writes
# only the keys that a batch updated. Tracking row counts for progress metrics would cost a read
# per write. Values already set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a query starts and copies them."""
    settings = dict(STATE_DEFAULTS)
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and the default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def batch_label(query_id: str, batch_id: int) -> str:
    """Return a batch label that is stable across retries.

    Batch ids reset under a new checkpoint. Including the query id, which is tied to the
    checkpoint, prevents those batches from being mistaken for retries.
    """
    return f"{query_id[:8]}-{batch_id}"


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored under `folder`.

    A job recreated with the same folder resumes from its checkpoint. It fails to start if any
    attribute listed in `fixed_options` has changed, since the stored state would then produce
    incorrect results.
    """

    output_mode = "append"
    fixed_options: tuple[str, ...] = ()

    # Whether an append-mode job writes batches without materializing them first.
    # Only valid for stateless queries.
    streams_through = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, source: DataFrame) -> DataFrame:
        """Define the streaming transformations, including any stateful ones."""

    @abstractmethod
    def write_batch(self, rows: DataFrame, label: str) -> None:
        """Write one micro-batch. After a failure it is retried with the same `label`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current main output. The job need not be running."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` or, if omitted, using `availableNow`."""
        self._check_options()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(source)
            .writeStream.queryName(f"{type(self).__name__} in {self.folder}")
            .outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _use_state_defaults(source.sparkSession):
            return writer.start()

    def catch_up(self, source: DataFrame) -> Self:
        """Process all currently available input, blocking until it is done."""
        self.start(source).awaitTermination()
        return self

    def _check_options(self) -> None:
        if not self.fixed_options:
            return
        fs = FileSystem(self.spark, self.folder)
        path = f"{self.folder}/options.json"
        current = json.dumps(
            {name: getattr(self, name) for name in self.fixed_options}, default=str
        )
        if not (stored := fs.read_note(path)):
            fs.write_note(path, current)
        elif json.loads(stored) != json.loads(current):
            raise ValueError(
                f"The job in {self.folder} was started with {stored} and cannot carry on with "
                f"{current}. Keep its options, or give it a new folder."
            )

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        label = batch_label(query_id, batch_id)
        if self.output_mode == "append" and self.streams_through:
            self.write_batch(rows, label)
            return
        # State is committed by evaluating the whole batch. That must happen exactly once, even
        # when the writes use the rows several times or, on a retry, not at all.
        with cached(
            rows if self.output_mode == "append" else self._detached(rows)
        ) as batch:
            batch.count()
            self.write_batch(batch, label)

    def _detached(self, rows: DataFrame) -> DataFrame:
        """Rebind a stateful micro-batch to the job's SparkSession.

        The union moves it out of the stream's session, where adaptive query execution is disabled.
        The coalesce drops the ordering from a sort aggregate, which breaks caching in Spark 4.1.
        """
        rebound = create_empty_df(self.spark, rows.schema).union(rows)
        return rebound.coalesce(get_shuffle_partitions(rows.sparkSession))
