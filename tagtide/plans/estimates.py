"""Approximate aggregates from compact sketches that can be stored per day and merged later."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import utc_date, utc_hour
from tagtide.operators.occurrences import (
    filter_dated_posts,
    envelope_tokens,
    hashtags,
    tokens,
)
from tagtide.operators.ranking import count_by
from tagtide.operators.sketches import CountMinSketch
from tagtide.sources.catalog import read_table
from tagtide.sources.tables import save
from tagtide.workspace import new_run_folder, get_shuffle_partitions

# HyperLogLog with 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

FREQUENCY_SKETCH = CountMinSketch()


def write_frequency_summaries(posts: DataFrame, path: str) -> DataFrame:
    """Write one fixed-size count-min sketch per arrival date, and return the table."""
    occurrences = tokens(posts, utc_date("received_at").alias("day"))
    return save(
        FREQUENCY_SKETCH.summarise(occurrences, ["day"]), path, partition_by=["day"]
    )


def write_author_summaries(posts: DataFrame, path: str) -> DataFrame:
    """Write one HyperLogLog sketch of `authors` per hashtag and day, and return the table."""
    valid_posts = filter_dated_posts(posts).filter(F.col("user_id").isNotNull())
    occurrences = hashtags(valid_posts, utc_date("ts").alias("day"), "user_id")
    sketches = occurrences.groupBy("token", "day").agg(
        F.hll_sketch_agg("user_id", HLL_PRECISION).alias("authors")
    )
    return save(sketches, path, partition_by=["day"])


def estimate_authors(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct authors per hashtag from the daily sketches."""
    cumulative_sketch = F.hll_union_agg("authors").over(
        Window.partitionBy("token").orderBy("day")
    )
    return summaries.select(
        "token",
        "day",
        F.hll_sketch_estimate("authors").alias("day_authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("authors_to_date"),
    )


def estimate_vocabulary_growth(records: DataFrame) -> DataFrame:
    """Return cumulative occurrences (exact) and distinct tokens (estimated) per kind and hour."""
    occurrences = envelope_tokens(records, utc_hour("sent_at").alias("hour_start"))
    # Pre-aggregate to build one partial sketch per shuffle partition instead of one per input file.
    counts = count_by(occurrences, "kind", "hour_start", "token")
    hourly = counts.groupBy("kind", "hour_start").agg(
        F.sum("frequency").alias("occurrences"),
        F.hll_sketch_agg("token", HLL_PRECISION).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("kind").orderBy("hour_start")
    return hourly.select(
        "kind",
        "hour_start",
        F.sum("occurrences").over(cumulative_window).alias("occurrences_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "tokens_to_date"
        ),
    )


def estimate_delay_quantiles(
    posts: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of the delay from creation to delivery, per creation date."""
    spark = posts.sparkSession
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    delays = filter_dated_posts(posts).select(
        utc_date("ts").alias("day"), delay.alias("delay")
    )
    # A single task merges each day's partial aggregates, so coalesce to bound their number by
    # cluster size rather than input size.
    delays = delays.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
    probabilities = [permille / 1000 for permille in permilles]
    daily = delays.groupBy("day").agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx("delay", probabilities, QUANTILE_ACCURACY).alias(
            "delay_seconds"
        ),
    )
    with_permilles = daily.withColumn(
        "permille", F.lit(list(permilles)).cast("array<bigint>")
    )
    quantiles = with_permilles.select(
        "day", "deliveries", F.inline(F.arrays_zip("permille", "delay_seconds"))
    )
    return quantiles.select("day", "permille", "deliveries", "delay_seconds")


def approx_token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each token in `saved_totals` from stored daily sketches."""
    posts = read_table(spark, data_dir, "posts")
    summaries = write_frequency_summaries(
        posts, new_run_folder(spark, "frequency_summaries")
    )
    return FREQUENCY_SKETCH.estimate(
        summaries, read_table(spark, data_dir, "saved_totals")
    )


def approx_hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct authors per hashtag from stored sketches."""
    posts = read_table(spark, data_dir, "posts")
    summaries = write_author_summaries(posts, new_run_folder(spark, "author_summaries"))
    return estimate_authors(summaries)


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per hour, how many distinct tokens the non-expiring running totals must store."""
    return estimate_vocabulary_growth(read_table(spark, data_dir, "envelope_records"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily delivery delay quantiles, for choosing how long to wait for late data."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "posts"))
