"""Counting and top-k selection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.workspace import get_shuffle_partitions

LEADERBOARD_SIZE = 10


def count_by(occurrences: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as `frequency`. Map-side aggregation prevents skew from hot keys."""
    return occurrences.groupBy(*keys).agg(F.count("*").alias("frequency"))


def top_k(
    rows: DataFrame,
    per: Sequence[str] = (),
    k: int = LEADERBOARD_SIZE,
    by: Sequence[Column | str] = ("frequency", "token"),
) -> DataFrame:
    """Return each group's top `k` rows in descending order of `by`, numbered as `rank`.

    No task sorts a whole group, because each partition emits only its local top `k` rows.
    The result has the grouping columns, then `rank`, then the remaining columns.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    order_by = [F.desc(column) for column in by]

    def rank_within(*partition_cols: Column | str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )

    spark = rows.sparkSession
    if not per:
        rows = rows.orderBy(*order_by).limit(k)
    elif k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark applies the per-partition limit automatically only up to this threshold.
        salt = F.pmod(F.xxhash64(*by), F.lit(get_shuffle_partitions(spark)))
        rows = rows.withColumn("rank", rank_within(*per, salt)).filter(
            F.col("rank") <= k
        )
    other_cols = [name for name in rows.columns if name not in (*per, "rank")]
    ranked = rows.withColumn("rank", rank_within(*per)).filter(F.col("rank") <= k)
    return ranked.select(*per, F.col("rank").cast("long"), *other_cols)


def leaderboard(
    occurrences: DataFrame, per: Sequence[str] = (), k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank each group's `k` most frequent tokens, breaking ties by descending token byte order."""
    return top_k(count_by(occurrences, *per, "token"), per, k)


def update_leaderboard(
    *candidates: DataFrame, per: Sequence[str] = (), k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank tokens by their maximum total across the `candidates` DataFrames.

    Totals never decrease, so the previous leaderboard and the totals updated since are enough to
    compute the new one. Cost scales with the size of the update rather than the vocabulary, and
    updates are idempotent.
    """
    columns = [*per, "token", "frequency"]
    combined = reduce(DataFrame.union, [rows.select(*columns) for rows in candidates])
    totals = combined.groupBy(*per, "token").agg(F.max("frequency").alias("frequency"))
    return top_k(totals, per, k)
