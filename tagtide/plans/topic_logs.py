"""Topic log replay: rebuild streaming counts and leaderboards, and audit the logs behind them."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    floor_div,
    floor_time,
    to_micros,
    period_index,
    start_of_period,
)
from tagtide.functions.tokens import HASHTAG, MENTION, is_routed_as
from tagtide.operators.occurrences import (
    ENVELOPE_TOPICS,
    decode_envelopes,
    envelope_tokens,
)
from tagtide.operators.ordered import OFFSETS_PER_BLOCK, offset_block, with_previous
from tagtide.operators.ranking import (
    LEADERBOARD_SIZE,
    update_leaderboard,
    count_by,
    top_k,
)
from tagtide.operators.snapshots import pack_snapshots, explode_snapshots
from tagtide.sources.catalog import TOPIC_LOGS, read_table
from tagtide.sources.tables import save
from tagtide.workspace import materialize, new_run_folder


def replay_batches(
    records: DataFrame, interval: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Count each token per `interval` of `sent_at`, with its cumulative `running_total`."""
    occurrences = envelope_tokens(
        records, floor_time("sent_at", interval).alias("batch_start")
    )
    counts = count_by(occurrences, "batch_start", "kind", "token")
    # After aggregation, even a hot key has one row per batch, so the time range bounds the window.
    cumulative_window = Window.partitionBy("kind", "token").orderBy("batch_start")
    return counts.withColumn(
        "running_total", F.sum("frequency").over(cumulative_window)
    )


def hourly_leaderboards(records: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rebuild the all-time leaderboards `as_of` the end of every hour, including idle hours.

    Totals never decrease, so a ranked token must have been in the top `k` of the last hour and
    day in which it occurred. Only those tokens are carried forward, not the whole vocabulary:
    each hour's top `k` to the end of that day, and each day's top `k` to the following days.
    """
    last_hour = records.select(F.max(period_index("sent_at", HOUR))).scalar()
    totals = replay_batches(records, HOUR).select(
        period_index("batch_start", HOUR).alias("hour"),
        "kind",
        "token",
        F.col("running_total").alias("frequency"),
    )
    hour, day = F.col("hour"), F.col("day")
    hourly_top_k = materialize(
        top_k(totals, ["hour", "kind"], k).withColumns(
            {"day": floor_div(hour, HOURS_PER_DAY), "last_hour": last_hour}
        )
    )

    def forward_fill_to_day_end(df: DataFrame, start_hour: Column) -> DataFrame:
        end_hour = F.least((day + 1) * HOURS_PER_DAY - 1, "last_hour")
        return df.withColumn("hour", F.explode(F.sequence(start_hour, end_hour)))

    last_day = floor_div(F.col("last_hour"), HOURS_PER_DAY)
    day_keys = ["day", "kind", "last_hour"]
    day_end_top_k = update_leaderboard(hourly_top_k, per=day_keys, k=k).filter(
        day < last_day
    )
    forward_filled = day_end_top_k.withColumn(
        "day", F.explode(F.sequence(day + 1, last_day))
    )
    day_start_top_k = update_leaderboard(forward_filled, per=day_keys, k=k)
    leaderboards = update_leaderboard(
        forward_fill_to_day_end(day_start_top_k, day * HOURS_PER_DAY),
        forward_fill_to_day_end(hourly_top_k, hour),
        per=["hour", "kind"],
        k=k,
    )
    as_of = start_of_period(hour + 1, HOUR).alias("as_of")
    return leaderboards.select(as_of, "kind", "rank", "token", "frequency")


def write_snapshot_history(
    records: DataFrame, path: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Overwrite the table at `path` with one JSON `snapshot` per hour and kind, and return it."""
    return save(
        pack_snapshots(hourly_leaderboards(records, k), ["as_of", "kind"]), path
    )


def find_offset_gaps(
    logs: Mapping[str, DataFrame], block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find missing offset ranges in the named logs, with the send times before and after each."""
    partition_cols = ["log_name", "topic", "partition_no"]
    offsets = reduce(
        DataFrame.unionByName,
        [
            records.withColumn("log_name", F.lit(name)).select(
                *partition_cols, "offset_no", "sent_at"
            )
            for name, records in logs.items()
        ],
    )
    lagged = with_previous(
        offsets, partition_cols, ["offset_no", "sent_at"], offset_block(block_size)
    )
    first_missing = F.col("previous.offset_no") + 1
    return lagged.filter(F.col("offset_no") > first_missing).select(
        *partition_cols,
        first_missing.alias("first_missing"),
        (F.col("offset_no") - 1).alias("last_missing"),
        F.col("previous.sent_at").alias("sent_before"),
        F.col("sent_at").alias("sent_after"),
    )


def count_retried_tokens(
    records: DataFrame,
    max_retry_gap: timedelta = timedelta(seconds=1),
    block_size: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Return the total `frequency` and `retried` count of each token inflated by producer retries.

    A record is a retry if the previous record in its partition has the same value and was sent
    within `max_retry_gap` of it.
    """
    partition_cols = ["topic", "partition_no"]
    lag_cols = ["offset_no", "sent_at", "record_value"]
    lagged = with_previous(
        records.select(*partition_cols, *lag_cols),
        partition_cols,
        lag_cols,
        offset_block(block_size),
    )
    gap_micros = F.abs(F.unix_micros("sent_at") - F.unix_micros("previous.sent_at"))
    is_retry = (F.col("record_value") == F.col("previous.record_value")) & (
        gap_micros <= to_micros(max_retry_gap)
    )
    occurrences = envelope_tokens(lagged, is_retry.alias("is_retry"))
    counts = occurrences.groupBy("kind", "token").agg(
        F.count("*").alias("frequency"), F.count_if("is_retry").alias("retried")
    )
    return counts.filter(F.col("retried") > 0)


def find_routing_mismatches(
    records: DataFrame, routes: Mapping[str, str] = ENVELOPE_TOPICS
) -> DataFrame:
    """Find texts routed to both the hashtag and mention topics whose record counts differ."""
    envelopes = decode_envelopes(records.filter(F.col("topic").isin(*routes.values())))
    grouped_by_text = envelopes.filter(
        is_routed_as(HASHTAG) & is_routed_as(MENTION)
    ).groupBy("text")
    counts = grouped_by_text.agg(
        F.count_if(F.col("topic") == routes[HASHTAG]).alias("hashtag_records"),
        F.count_if(F.col("topic") == routes[MENTION]).alias("mention_records"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    return counts.filter(F.col("hashtag_records") != F.col("mention_records"))


def count_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts and running totals for each 10-second batch of the envelope topics."""
    return replay_batches(read_table(spark, data_dir, "envelope_records"))


def backfill_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly snapshots of the all-time leaderboards and return the written entries."""
    records = read_table(spark, data_dir, "envelope_records")
    history = write_snapshot_history(records, new_run_folder(spark, "snapshot_history"))
    return explode_snapshots(history, F.col("snapshot"), "as_of")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic logs, and therefore from the counts."""
    return find_offset_gaps(
        {name: read_table(spark, data_dir, name) for name in TOPIC_LOGS}
    )


def retry_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each token's all-time total comes from producer retries."""
    return count_retried_tokens(read_table(spark, data_dir, "envelope_records"))


def reconcile_routed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts that belong on both envelope topics but have mismatched record counts."""
    return find_routing_mismatches(read_table(spark, data_dir, "envelope_records"))
