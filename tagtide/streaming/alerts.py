"""Alerts when a token's all-time total reaches a power of ten."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.occurrences import ENVELOPE_TOPICS, envelope_tokens
from tagtide.sources.catalog import read_table, stream_table
from tagtide.sources.tables import Table
from tagtide.streaming.job import StreamJob
from tagtide.workspace import new_run_folder

# Every power of ten from 10 up that a 64-bit total can reach.
THRESHOLDS = [10**exponent for exponent in range(1, 19)]


class ThresholdAlerts(StreamJob):
    """Appends to the `alerts` table in the micro-batch where a total reaches a threshold.

    Totals start from `saved`, a static baseline table of `(token, frequency)`.
    """

    output_mode = "update"
    fixed_options = ("routes",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        saved: DataFrame,
        routes: Mapping[str, str] = ENVELOPE_TOPICS,
    ):
        super().__init__(spark, folder)
        self.routes = dict(routes)
        self.saved = saved.select("token", F.col("frequency").alias("saved"))
        self.alerts = Table(
            spark,
            f"{folder}/alerts",
            "token string, threshold bigint, total bigint, batch string",
            compact=True,
        )

    def plan(self, source: DataFrame) -> DataFrame:
        occurrences = envelope_tokens(source, topics=self.routes)
        return occurrences.groupBy("token").agg(F.count("*").alias("streamed"))

    def write_batch(self, rows: DataFrame, label: str) -> None:
        # Joining after the aggregation avoids skew: each changed token appears only once.
        # Pre-filtering the stored tables with semi joins lets Spark broadcast a small batch.
        baseline = self.saved.join(rows, "token", "left_semi")
        existing_alerts = self.alerts.read().join(rows, "token", "left_semi")
        with_baseline = rows.join(baseline, "token", "left").fillna({"saved": 0})
        totals = with_baseline.withColumn("total", F.col("saved") + F.col("streamed"))
        crossed = F.filter(
            F.lit(THRESHOLDS),
            lambda level: (level > F.col("saved")) & (level <= F.col("total")),
        )
        candidates = totals.select(
            "token", F.explode(crossed).alias("threshold"), "total"
        )
        new_alerts = candidates.join(
            existing_alerts, ["token", "threshold"], "left_anti"
        )
        self.alerts.append(new_alerts.withColumn("batch", F.lit(label)), label)

    def result(self) -> DataFrame:
        """Return the `token` and `threshold` of every alert."""
        return self.alerts.read().select("token", "threshold")


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised as all-time totals reach 10, 100, 1,000 and so on."""
    baseline = read_table(spark, data_dir, "saved_totals")
    job = ThresholdAlerts(spark, new_run_folder(spark, "threshold_alerts"), baseline)
    return job.catch_up(stream_table(spark, data_dir, "envelope_records")).result()
