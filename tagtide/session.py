"""Spark session defaults for the CLI. Library functions accept any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has statistics that support timestamp filter pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing Python call sites costs several JVM calls per column in every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "tagtide", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with `DEFAULTS` and `settings`."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
