"""Serialize leaderboards to JSON snapshots and parse snapshots into rows or chart series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.tokens import classify_token
from tagtide.functions.wire import decode_snapshot, encode_snapshot, decode_utf8
from tagtide.operators.projection import with_computed

DASHBOARD_PARTITION = 0


def pack_snapshots(ranked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Serialize each leaderboard (at most k rows) to one JSON `snapshot` in rank order."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "token", "frequency")))
    leaderboards = ranked.groupBy(*group_cols).agg(entries.alias("entries"))
    snapshot = encode_snapshot(F.col("entries.token"), F.col("entries.frequency"))
    return leaderboards.select(*group_cols, snapshot.alias("snapshot"))


def explode_snapshots(df: DataFrame, snapshot: Column, *keep_cols: str) -> DataFrame:
    """Return one row per snapshot entry: `keep_cols`, `kind`, `rank`, `token` and `frequency`."""
    entries = df.select(
        *keep_cols, F.posexplode(decode_snapshot(snapshot)).alias("place", "entry")
    )
    rank = (F.col("place") + 1).cast("long").alias("rank")
    return entries.select(
        *keep_cols, classify_token("entry.token").alias("kind"), rank, "entry.*"
    )


def with_snapshot_entries(records: DataFrame) -> DataFrame:
    """Add each record's snapshot `entries`; null if the record is not a snapshot."""
    return with_computed(records, entries=decode_snapshot(decode_utf8("record_value")))


def extract_chart_series(records: DataFrame) -> DataFrame:
    """Return aligned `labels` and `counts` per kind and snapshot in the dashboard partition."""
    snapshots = with_snapshot_entries(
        records.filter(F.col("partition_no") == DASHBOARD_PARTITION)
    )
    kinds = F.array_distinct(
        F.transform("entries.token", lambda token: classify_token(token))
    )
    kind_entries = F.filter(
        "entries", lambda entry: classify_token(entry.token) == F.col("kind")
    )
    series = snapshots.withColumn("kind", F.explode(kinds)).withColumn(
        "entries", kind_entries
    )
    return series.select(
        "topic",
        "kind",
        "offset_no",
        "sent_at",
        F.col("entries.token").alias("labels"),
        F.col("entries.frequency").alias("counts"),
    )
