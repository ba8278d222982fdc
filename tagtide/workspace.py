"""Intermediate results that outlive any executor, kept under `spark.checkpoint.dir`."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from typing import Any
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.folders import FileSystem

TASK_ROWS_SETTING = "spark.tagtide.taskRows"
DEFAULT_TASK_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module or package by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder below `spark.checkpoint.dir`.

    Only a single-process session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlsplit(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtide-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the outputs of one run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core, with at most `get_rows_per_task` rows per task."""
    return max(
        spark.sparkContext.defaultParallelism, ceil(rows / get_rows_per_task(spark))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, size=F.count("*"))
    return materialized_df, metrics["size"]


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, for large results that are read several times.

    Parquet allows column pruning and gives the planner accurate size statistics. A checkpoint
    inherits its plan's size estimate, which iterative self-joins inflate until planning hangs.
    """
    return _write_and_read(rows, new_run_folder(rows.sparkSession, "scratch"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `write_scratch_table` whose tables are deleted on context exit.

    Any data needed afterwards must be saved elsewhere before the context exits.
    """
    folder = new_run_folder(spark, "scratch")
    try:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid.uuid4().hex[:12]}")
    finally:
        FileSystem(spark, folder).remove(folder)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to Parquet with shuffle file cleanup enabled, then read them back."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # Spark reads the setting at planning time, so create a new DataFrame to pick it up.
        rows.select("*").write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
