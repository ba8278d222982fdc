"""Helpers for validating and deduplicating the vectors of an embedding table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 32_768


def finite_or_null(vector: Column) -> Column:
    """Return the vector, or null if any element is null, infinite or NaN."""
    return F.when(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), vector
    )


def deduplicate_by_vec_id(df: DataFrame, vector: Column) -> DataFrame:
    """Return one row per non-null `vec_id`, keeping its greatest non-null `vector`."""
    vectors = df.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return (
        vectors.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
