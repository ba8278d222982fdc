"""Sessionize token occurrences using a maximum inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.clock import to_micros, period_index
from tagtide.operators.ordered import merge_intervals

SESSION_SCHEMA = (
    "token string, first_seen timestamp, last_seen timestamp, frequency bigint"
)


def build_partial_sessions(
    occurrences: DataFrame, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate occurrences into one partial session per token and period of length `gap`.

    Inactivity within such a period cannot exceed the gap, so a plain aggregation with map-side
    combining reduces even the hottest token to one row per period before any sorting.
    """
    periods = occurrences.groupBy("token", period_index(time_col, gap).alias("period"))
    return periods.agg(
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        F.count("*").alias("frequency"),
    ).drop("period")


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each token's sessions that overlap or are at most `gap` apart."""
    bounds = ["first_seen", "last_seen"]
    sessions_micros = sessions.withColumns(
        {bound: F.unix_micros(bound) for bound in bounds}
    )
    frequency = F.sum("frequency").alias("frequency")
    merged = merge_intervals(
        sessions_micros, ["token"], *bounds, F.lit(to_micros(gap)), frequency
    )
    return merged.withColumns({bound: F.timestamp_micros(bound) for bound in bounds})
