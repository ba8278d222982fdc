"""Leaderboard snapshot history: entries, rank changes, streaks, count resets and outages.

Topics are skewed: one dashboard may account for a third of all snapshots. Consecutive snapshots
are therefore compared within offset blocks rather than in one window partition per topic.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import floor_div, to_micros, period_index
from tagtide.functions.tokens import classify_token
from tagtide.operators.ordered import (
    OFFSETS_PER_BLOCK,
    merge_intervals,
    number_in_blocks,
    offset_block,
    with_previous,
)
from tagtide.operators.snapshots import extract_chart_series, with_snapshot_entries
from tagtide.sources.catalog import read_table
from tagtide.sources.tables import QuarantineSplit, save_with_quarantine
from tagtide.workspace import materialize, new_run_folder

_CHART_KEYS = ["topic", "kind"]


def write_entry_history(records: DataFrame, path: str) -> QuarantineSplit:
    """Write one row per snapshot entry, and quarantine records that are not valid snapshots."""
    is_invalid = F.col("entries").isNull()
    exploded = (
        with_snapshot_entries(records)
        .filter(is_invalid | (F.array_size("entries") > 0))
        .withColumn("rejected", F.when(is_invalid, F.struct(*records.columns)))
        .select("*", F.posexplode_outer("entries").alias("place", "entry"))
    )
    entries = exploded.select(
        "topic",
        "partition_no",
        "offset_no",
        "sent_at",
        (F.col("place") + 1).cast("long").alias("entry_no"),
        classify_token("entry.token").alias("kind"),
        "entry.*",
        "rejected",
    )
    return save_with_quarantine(entries, path)


def find_count_resets(
    records: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find snapshots whose maximum count is lower than in the previous snapshot."""
    max_counts = extract_chart_series(records).select(
        *_CHART_KEYS, "offset_no", "sent_at", F.array_max("counts").alias("top")
    )
    lagged = with_previous(
        max_counts,
        _CHART_KEYS,
        ["offset_no", "sent_at", "top"],
        offset_block(block_size),
    )
    return lagged.filter(F.col("top") < F.col("previous.top")).select(
        *_CHART_KEYS,
        "offset_no",
        "sent_at",
        F.col("previous.offset_no").alias("previous_offset"),
        F.col("previous.top").alias("previous_top"),
        F.col("top").alias("new_top"),
    )


def find_rank_changes(
    records: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find tokens whose rank changed since the previous snapshot; absent tokens have a null rank."""
    snapshots = extract_chart_series(records).select(
        *_CHART_KEYS, "offset_no", "labels"
    )
    lagged = with_previous(
        snapshots, _CHART_KEYS, ["offset_no", "labels"], offset_block(block_size)
    )
    old_labels = F.coalesce("previous.labels", F.array())
    new_labels = F.col("labels")

    def get_rank(labels: Column) -> Column:
        return F.nullif(F.array_position(labels, F.col("token")), F.lit(0))

    return (
        lagged.filter(old_labels != new_labels)
        .withColumn("token", F.explode(F.array_union(old_labels, new_labels)))
        .withColumns(
            {"old_rank": get_rank(old_labels), "new_rank": get_rank(new_labels)}
        )
        .filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
        .drop("labels", "previous")
    )


def find_leaderboard_streaks(
    records: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find each token's streaks of consecutive snapshots, with their length and best rank."""
    snapshots = extract_chart_series(records).select(
        *_CHART_KEYS, "offset_no", "labels"
    )
    # Row numbering reads its input twice, so materialize the snapshots to avoid reparsing them.
    numbered = number_in_blocks(
        materialize(snapshots), _CHART_KEYS, ["offset_no"], offset_block(block_size)
    )
    entries = numbered.select("*", F.posexplode("labels").alias("place", "token"))

    # Gaps and islands per block: snapshot number minus token row number is constant in a streak.
    block_keys = [*_CHART_KEYS, "token", "block"]
    token_row_no = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("row_no")
    )
    bucketed = entries.withColumn("block", floor_div(F.col("row_no"), block_size))
    with_streak_ids = bucketed.withColumn("run", F.col("row_no") - token_row_no)
    partial_streaks = with_streak_ids.groupBy(*block_keys, "run").agg(
        F.min("row_no").alias("first_no"),
        F.max("row_no").alias("last_no"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.min(F.col("place") + 1).cast("long").alias("best_rank"),
        F.max(F.col("row_no") == F.col("row_count")).alias("ongoing"),
    )

    # Only streaks at a block boundary can span blocks, so only those share one group per token.
    at_boundary = (F.col("first_no") % block_size == 0) | (
        (F.col("last_no") + 1) % block_size == 0
    )
    streaks = merge_intervals(
        partial_streaks.withColumn("block", F.when(~at_boundary, F.col("block"))),
        block_keys,
        "first_no",
        "last_no",
        F.lit(1),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(F.col("last_no") - F.col("first_no") + 1).alias("boards"),
        F.min("best_rank").alias("best_rank"),
        F.max("ongoing").alias("ongoing"),
    )
    return streaks.drop("block", "first_no", "last_no")


def find_stale_intervals(
    records: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find intervals longer than `max_gap` in which a chart received no snapshot."""
    # Such a gap cannot fit inside one period, so aggregate per chart and period before sorting.
    periods = (
        extract_chart_series(records)
        .groupBy(*_CHART_KEYS, period_index("sent_at", max_gap))
        .agg(
            F.min("sent_at").alias("refreshed_at"), F.max("sent_at").alias("last_sent")
        )
    )
    stale_since = F.lag("last_sent").over(
        Window.partitionBy(*_CHART_KEYS).orderBy("refreshed_at")
    )
    gaps = periods.select(
        *_CHART_KEYS, stale_since.alias("stale_since"), "refreshed_at"
    )
    gap_micros = F.unix_micros("refreshed_at") - F.unix_micros("stale_since")
    return gaps.filter(gap_micros > to_micros(max_gap)).withColumn(
        "stale_seconds", gap_micros / 1e6
    )


def unpack_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every published snapshot's entries, with their position and token kind."""
    records = read_table(spark, data_dir, "snapshot_records")
    return write_entry_history(
        records, new_run_folder(spark, "snapshot_entries")
    ).accepted


def snapshot_count_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots where all-time counts dropped because a restart lost the totals."""
    return find_count_resets(read_table(spark, data_dir, "snapshot_records"))


def snapshot_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of tokens that enter, leave or move on each published leaderboard."""
    return find_rank_changes(read_table(spark, data_dir, "snapshot_records"))


def snapshot_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's streaks of consecutive appearances on a published leaderboard."""
    return find_leaderboard_streaks(read_table(spark, data_dir, "snapshot_records"))


def dashboard_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a dashboard chart received no snapshot for over a minute."""
    return find_stale_intervals(read_table(spark, data_dir, "snapshot_records"))
