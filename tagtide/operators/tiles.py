"""Pass rows to Python in bounded batches, using hash sampling or tiled comparisons."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.joins import LookupTable
from tagtide.workspace import get_shuffle_partitions


def sample_by_hash(
    df: DataFrame, hash_col: Column, max_rows: int, row_count: int = 0
) -> DataFrame:
    """Return the `max_rows` rows with the lowest 64-bit `hash_col`, in ascending hash order.

    If the total `row_count` is given, each task prefilters its rows by a hash threshold. In that
    case `df` should be materialized, or predicate pushdown would compute its columns twice.
    """
    if row_count > (oversample_size := 2 * max_rows + 100):
        df = df.filter(hash_col < 2**64 * oversample_size // row_count - 2**63)
    return df.orderBy(hash_col).limit(max_rows)


def collect_sample(df: DataFrame, max_rows: int, row_count: int = 0) -> pa.Table:
    """Collect at most `max_rows` rows as an Arrow table, sampled and ordered by content hash."""
    return sample_by_hash(df, F.xxhash64(*df.columns), max_rows, row_count).toArrow()


def compare_in_tiles(
    members: DataFrame,
    probes: DataFrame,
    key_col: str,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply `compare_fn` per tile, covering each member-probe pair in a `block` exactly once.

    If either side of a block exceeds `tile_rows` rows, it is split into buckets by a hash of
    `key_col`. Each pair of buckets is a separate call, which limits the input of a call to roughly
    `tile_rows` rows per side.
    """
    sides = members.select("block", F.lit(True).alias("is_member")).union(
        probes.select("block", F.lit(False))
    )
    bucket_counts = sides.groupBy("block").agg(
        F.ceil(F.count_if("is_member") / tile_rows).alias("member_parts"),
        F.ceil(F.count_if(~F.col("is_member")) / tile_rows).alias("visitor_parts"),
    )
    bucket_lookup = LookupTable(
        bucket_counts.filter(F.least("member_parts", "visitor_parts") > 0)
    )
    tile_cols = ["block", "member_part", "visitor_part"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = bucket_lookup.join(df, ["block"]).select(
            *df.columns,
            F.pmod(F.xxhash64(key_col, "block"), F.col(f"{side}_parts")).alias(
                f"{side}_part"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
        )
        # An explicit partition count stops Spark from coalescing partitions with small input.
        return tiled.repartition(get_shuffle_partitions(df.sparkSession), *tile_cols)

    left, right = assign_tiles(members, "member", "visitor"), assign_tiles(
        probes, "visitor", "member"
    )
    # Both sides may come from the same table, so re-alias the columns to avoid ambiguity.
    left, right = (df.toDF(*df.columns).groupBy(*tile_cols) for df in (left, right))
    return left.cogroup(right).applyInArrow(compare_fn, output_schema)
