"""Dashboard serving tables, updated incrementally from published leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.wire import decode_utf8
from tagtide.operators.joins import lookup_join
from tagtide.operators.ranking import LEADERBOARD_SIZE, top_k
from tagtide.operators.snapshots import extract_chart_series
from tagtide.sources.catalog import RECORD_SCHEMA, stream_table
from tagtide.sources.tables import KeyedTable, Table
from tagtide.streaming.job import StreamJob
from tagtide.workspace import new_run_folder


class ChartSeries(StreamJob):
    """Maintains the `charts` table: the latest hashtag chart and mention chart for each topic.

    The record with the highest offset is kept, so replayed or reordered snapshots have no effect.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.charts = KeyedTable(
            spark,
            f"{folder}/charts",
            "topic string, kind string, offset_no bigint, "
            "labels array<string>, counts array<bigint>",
            keys=["topic", "kind"],
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        latest_chart = F.max(F.struct("offset_no", "labels", "counts")).alias("chart")
        charts_df = (
            extract_chart_series(source_df).groupBy("topic", "kind").agg(latest_chart)
        )
        return charts_df.select("topic", "kind", "chart.*")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.charts.upsert(batch_df, label)

    def result(self) -> DataFrame:
        """Return the current charts as parallel `labels` and `counts` arrays."""
        return self.charts.read()


class LatestCounts(StreamJob):
    """Maintains the `counts` table: each token's latest published count and `on_board` flag.

    Records that lack a UTF-8 key or a decimal count are written to the `quarantine` table.
    """

    fixed_options = ("k",)
    streams_through = False
    _PARTITION = ("topic", "partition_no")
    _KEY = (*_PARTITION, "token")

    def __init__(self, spark: SparkSession, folder: str, k: int = LEADERBOARD_SIZE):
        super().__init__(spark, folder)
        self.k = k
        self.quarantine = Table(spark, f"{folder}/quarantine", RECORD_SCHEMA)
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "topic string, partition_no bigint, token string, offset_no bigint, "
            "frequency bigint, on_board boolean",
            keys=self._KEY,
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        digits = F.regexp_substr(
            F.col("record_value").cast("string"), F.lit(r"\A[0-9]{1,18}\z")
        )
        return source_df.withColumns(
            {"token": decode_utf8("record_key"), "frequency": digits.cast("long")}
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        is_valid = F.col("token").isNotNull() & F.col("frequency").isNotNull()
        self.quarantine.append(batch_df.filter(~is_valid), label)
        self.counts.upsert(self._changes(batch_df.filter(is_valid)), label)

    def result(self) -> DataFrame:
        """Return the serving table."""
        return self.counts.read()

    def _changes(self, records_df: DataFrame) -> DataFrame:
        """Re-rank the affected partitions, as counts can decrease, and return the changed rows."""
        partitions_df = records_df.select(*self._PARTITION).distinct()
        existing_df = lookup_join(
            self.counts.read(), partitions_df, self._PARTITION, "left_semi"
        )
        versions_df = existing_df.unionByName(
            records_df.select(*self._KEY, "offset_no", "frequency"),
            allowMissingColumns=True,
        )
        # `on_board` is null when the latest version is a new record, so it counts as changed below.
        latest = F.max(F.struct("offset_no", "frequency", "on_board")).alias("newest")
        latest_df = (
            versions_df.groupBy(*self._KEY).agg(latest).select(*self._KEY, "newest.*")
        )
        top_k_df = top_k(latest_df, self._PARTITION, self.k).select(*self._KEY, "rank")
        in_top_k = F.col("rank").isNotNull()
        ranked_df = latest_df.join(top_k_df, list(self._KEY), "left")
        changed_df = ranked_df.filter(~in_top_k.eqNullSafe(F.col("on_board")))
        return changed_df.withColumn("on_board", in_top_k)


def dashboard_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots and return each dashboard's latest charts as label and count arrays."""
    job = ChartSeries(spark, new_run_folder(spark, "chart_series"))
    return job.catch_up(stream_table(spark, data_dir, "snapshot_records")).result()


def compact_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the keyed topics to the latest count per key and flag the current top ten."""
    job = LatestCounts(spark, new_run_folder(spark, "latest_counts"))
    return job.catch_up(stream_table(spark, data_dir, "keyed_records")).result()
