"""Next-day forecasts of hourly counts for established hashtags.

The forecast for an hour is the weighted median of the counts around that hour on all earlier days,
with recent days weighted more heavily. The median minimises absolute error and is robust to one-off
spikes, which would skew a mean.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    floor_div,
    period_index,
    start_of_period,
)
from tagtide.models.holdout import hold_out_last_day
from tagtide.operators.occurrences import filter_dated_posts, hashtags
from tagtide.operators.ranking import count_by
from tagtide.sources.catalog import read_table
from tagtide.workspace import materialize

# Use integer weights so that summation order cannot change the median.
_WEIGHT_SCALE = 10**6


def fit_hourly_baseline(
    hourly_counts: DataFrame,
    days: Sequence[int],
    radius_hours: int,
    half_weight_days: int,
) -> DataFrame:
    """Fit each `token`'s `predicted` count per `hour_of_day` from the hourly counts of `days`.

    Counts up to `radius_hours` away contribute with linearly decaying weights. A day that is
    `half_weight_days` older than the last has weight 1/2, one twice as old 1/3, and so on.
    Hours with a median of zero are omitted.
    """
    scale = _WEIGHT_SCALE * half_weight_days
    origin = max(days, default=0) + half_weight_days
    day_weight = F.floor(scale / (origin - floor_div(F.col("hour"), HOURS_PER_DAY)))
    hour_offsets = F.explode(F.sequence(F.lit(-radius_hours), F.lit(radius_hours)))
    weighted_counts = hourly_counts.withColumn("shift", hour_offsets).select(
        "token",
        F.pmod(F.col("hour") + F.col("shift"), F.lit(HOURS_PER_DAY)).alias(
            "hour_of_day"
        ),
        "frequency",
        (day_weight * (radius_hours + 1 - F.abs("shift"))).alias("weight"),
    )
    # Hours without occurrences have no rows, but contribute to the total weight as zero counts.
    total_weight = (
        sum(scale // (origin - day) for day in days) * (radius_hours + 1) ** 2
    )
    frequency_window = Window.partitionBy("token", "hour_of_day").orderBy(
        F.desc("frequency")
    )
    return (
        weighted_counts.withColumn("at_least", F.sum("weight").over(frequency_window))
        .filter(2 * F.col("at_least") > total_weight)
        .groupBy("token", "hour_of_day")
        .agg(F.max("frequency").alias("predicted"))
    )


def forecast_last_day(
    posts: DataFrame,
    min_occurrences: int = 20,
    radius_hours: int = 3,
    half_weight_days: int = 28,
) -> DataFrame:
    """Forecast the latest day's hourly counts from the earlier days.

    Returns `token`, `hour_start`, `actual` and `predicted` for hashtags that occur at least
    `min_occurrences` times before that day.
    """
    split = hold_out_last_day(posts)
    cutoff_hour = split.held_out_day * HOURS_PER_DAY
    hour = F.col("hour")
    frequency = F.col("frequency")

    hourly_counts = count_by(
        hashtags(filter_dated_posts(posts), period_index("ts", HOUR).alias("hour")),
        "token",
        "hour",
    )
    # After aggregation even a hot key has only one row per hour, so it fits in a single task.
    training_occurrences = F.sum(F.when(hour < cutoff_hour, frequency)).over(
        Window.partitionBy("token")
    )
    eligible_counts = materialize(
        hourly_counts.withColumn("uses", training_occurrences).filter(
            F.col("uses") >= min_occurrences
        )
    )
    training_counts = eligible_counts.filter(hour < cutoff_hour)
    baseline = fit_hourly_baseline(
        training_counts, split.training_days, radius_hours, half_weight_days
    )

    return (
        eligible_counts.select("token")
        .distinct()
        .withColumn(
            "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .withColumn("hour", cutoff_hour + F.col("hour_of_day"))
        .join(eligible_counts, ["token", "hour"], "left")
        .join(baseline, ["token", "hour_of_day"], "left")
        .select(
            "token",
            start_of_period(hour, HOUR).alias("hour_start"),
            F.coalesce(frequency, F.lit(0)).alias("actual"),
            F.coalesce("predicted", F.lit(0)).cast("double").alias("predicted"),
        )
    )


def forecast_hashtag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly counts of established hashtags on the last archived day."""
    return forecast_last_day(read_table(spark, data_dir, "posts"))
