"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tagtide.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_LIMIT_SETTING = "spark.tagtide.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_SALT_COLUMN = "_lane"
_SALT_COUNT_COLUMN = "_lanes"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the memory that one row uses in a hash table."""
    size = F.lit(16 * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += 4 * F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


class LookupTable:
    """The smaller side of a join, materialized once with row count and size metrics.

    A table within `spark.tagtide.broadcastBytes` is broadcast, so the other side is not
    shuffled. A larger table uses a shuffle join with salted hot keys.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        self.rows, self.metrics = materialize_with_metrics(
            rows,
            _count=F.count("*"),
            _bytes=F.sum(estimate_row_bytes(rows.schema)),
            **metrics,
        )
        self.count: int = self.metrics["_count"]
        self.bytes: int = self.metrics["_bytes"] or 0
        self.is_small = self.bytes <= get_broadcast_limit(rows.sparkSession)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        rename: dict[str, str] | None = None,
    ) -> DataFrame:
        """Return `facts.join(rows, on, how)`, after applying `rename` to the lookup columns."""
        rows = self.rows.withColumnsRenamed(rename) if rename else self.rows
        if self.is_small:
            return facts.join(F.broadcast(rows), list(on), how)
        return SaltedRows(facts, on).join(rows, how)


def lookup_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a lookup `table` that is used only once."""
    return LookupTable(table).join(facts, on, how)


class SaltedRows:
    """The larger side of a shuffle join, with each hot key spread over several salt values.

    A key is hot if it has more rows than an average task. There are fewer such keys than
    shuffle partitions, so the list of hot keys is always safe to broadcast.
    """

    def __init__(self, facts: DataFrame, on: Sequence[str]):
        self._keys = list(on)
        self._partitions = get_shuffle_partitions(facts.sparkSession)
        key_counts = facts.groupBy(*on).agg(F.count("*").alias("_rows"))
        rows_per_partition = (
            key_counts.select(F.sum("_rows")).scalar() / self._partitions
        )
        num_salts = (
            F.ceil(F.col("_rows") / rows_per_partition)
            .cast("int")
            .alias(_SALT_COUNT_COLUMN)
        )
        self._hot = F.broadcast(
            materialize(
                key_counts.select(*on, num_salts).filter(F.col(_SALT_COUNT_COLUMN) > 1)
            )
        )
        # Salting by input partition ID separates even identical rows and, unlike a random salt,
        # gives the same value when a task is retried.
        self.rows = self._with_lane(facts, lambda count: F.spark_partition_id() % count)

    def _with_lane(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        salt = salt_fn(F.coalesce(_SALT_COUNT_COLUMN, F.lit(1)))
        return (
            rows.join(self._hot, self._keys, "left")
            .withColumn(_SALT_COLUMN, salt)
            .drop(_SALT_COUNT_COLUMN)
        )

    def pin(self) -> Self:
        """Partition, sort and cache the rows so that repeated joins shuffle only the other side."""
        join_keys = [*self._keys, _SALT_COLUMN]
        partitioned = self.rows.repartition(self._partitions, *join_keys)
        self.rows = partitioned.sortWithinPartitions(*join_keys).persist()
        return self

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join to `table` (inner, left, left_semi or left_anti), replicating only its hot keys."""
        replicated = self._with_lane(
            table, lambda count: F.explode(F.sequence(F.lit(0), count - 1))
        )
        return self.rows.join(
            replicated.hint("merge"), [*self._keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 1024
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    Each side of a large group is split into tiles of about `tile_rows` distinct rows. Every pair
    of tiles gets its own join key, which distributes the group's matches over many tasks.
    """
    keys = list(on)
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    tile_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_left") / tile_rows).alias("_left_tiles"),
        F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_right_tiles"),
    )
    hot_keys = LookupTable(
        tile_counts.filter(F.col("_left_tiles") * F.col("_right_tiles") > 1)
    )
    if not hot_keys.count:
        return left.join(right, keys)

    def assign_tiles(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            F.coalesce(f"{side}_tiles", F.lit(1)) for side in (this_side, other_side)
        )
        tiled = hot_keys.join(rows, keys, "left").select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), num_tiles).alias(this_side),
            F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(other_side),
        )
        # An explicit partition count stops Spark from coalescing tiles whose input is small.
        return tiled.repartition(
            get_shuffle_partitions(rows.sparkSession), *keys, "_left", "_right"
        )

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")
