"""Utilities for replaying a stored table as a stream in a specified order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.sources.catalog import create_file_stream_reader
from tagtide.sources.folders import FileSystem


def get_time_range(df: DataFrame, time_col: str) -> tuple[int, int]:
    """Return the min and max of `time_col` in epoch microseconds, or zeros if `df` is empty."""
    start, end = df.select(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()
    return start or 0, end or 0


def replay(
    df: DataFrame, slice_expr: Column, num_slices: int, folder: str
) -> Iterator[DataFrame]:
    """Add slices of `df` to a file source one at a time, yielding the stream after each.

    Slices are numbered from 0. The data is staged once and read in batches of bounded size. As
    in a topic with short retention, each slice is deleted as soon as the caller has consumed it.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/waiting"
    landing_dir = f"{folder}/landed"
    df.withColumn("slice", slice_expr).write.partitionBy("slice").parquet(staging_dir)
    fs = FileSystem(spark, folder)
    fs.make(landing_dir)
    stream_df = (
        create_file_stream_reader(spark)
        .schema(df.schema)
        .parquet(landing_dir, recursiveFileLookup=True)
    )
    for slice_no in range(num_slices):
        partition = f"slice={slice_no}"
        fs.make(f"{staging_dir}/{partition}")
        fs.move(f"{staging_dir}/{partition}", f"{landing_dir}/{partition}")
        yield stream_df
        fs.remove(f"{landing_dir}/{partition}")
