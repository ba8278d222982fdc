"""Tests for ranking, join and ordered operators, including code paths used only for large data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tagtide.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    SaltedRows,
    lookup_join,
    tiled_join,
)
from tagtide.operators.ordered import (
    merge_intervals,
    number_rows,
    offset_block,
    with_previous,
)
from tagtide.operators.ranking import top_k
from tagtide.operators.tiles import collect_sample
from tests.support import rows_of, session_settings, make_df


def test_top_k_breaks_ties_by_descending_token_byte_order(spark):
    # In UTF-16 order the full-width tilde would rank ahead of the emoji.
    tokens = ["#😀", "#～", "#zebra", "#apple", "#Zebra", '#Apple"']
    counts_df = make_df(
        spark,
        "token string, frequency bigint",
        [(token, 6) for token in sorted(tokens)],
    )
    assert [token for _, token, _ in rows_of(top_k(counts_df))] == tokens


@pytest.mark.parametrize("k", [1, 10, 1500])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    df = spark.range(4000).select((F.col("id") % 2).alias("side"), "id")
    expected = [
        (side, rank, 4000 + side - 2 * rank)
        for side in (0, 1)
        for rank in range(1, k + 1)
    ]
    assert rows_of(top_k(df, ["side"], k, by=["id"])) == expected


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and some keys are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 != 1, F.col("id"))
    return spark.range(0, 6000, numPartitions=32).select(key.alias("key"))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = make_df(
        spark, "key bigint, value string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    assert rows_of(lookup_join(skewed, lookup_df, ["key"], how)) == rows_of(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_salting_distributes_identical_rows_across_partitions(spark, skewed):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, shuffle_conf):
        joined_df = SaltedRows(skewed, ["key"]).join(spark.range(6000).toDF("key"))
        partition_sizes = Counter(rows_of(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 0.15 * partition_sizes.total()


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: 10_000}):
        assert LookupTable(spark.range(100)).is_small
        assert not LookupTable(
            spark.range(2).select(F.repeat(F.lit("x"), 6000).alias("text"))
        ).is_small


def test_tiled_join_matches_standard_join_and_splits_hot_key(spark):
    left_df = spark.range(150).select(
        F.greatest(F.col("id") - 99, F.lit(0)).alias("key"), "id"
    )
    right_df = left_df.toDF("key", "other")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key"))
    partition_sizes = Counter(rows_of(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 0.5 * partition_sizes.total()


@pytest.mark.parametrize("block_size", [1, 7, 10**6])
def test_previous_row_is_found_across_blocks(spark, block_size):
    offsets = sorted(Random(0).sample(range(-100, 300), 60))
    df = make_df(
        spark,
        "topic string, offset_no bigint",
        [(topic, offset) for topic in "ab" for offset in offsets],
    )
    lagged_df = with_previous(df, ["topic"], ["offset_no"], offset_block(block_size))
    expected = [
        (topic, offset, previous)
        for topic in "ab"
        for offset, previous in zip(offsets, [None, *offsets])
    ]
    assert (
        rows_of(
            lagged_df.select(
                "topic", "offset_no", F.col("previous.offset_no").alias("before")
            )
        )
        == expected
    )


def test_rows_are_numbered_across_range_partitions(spark):
    df = spark.range(300).select((F.col("id") >= 10).alias("large"), "id")
    expected = [
        (n >= 10, n, *((300 - n, 290) if n >= 10 else (10 - n, 10))) for n in range(300)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert rows_of(number_rows(df, ["large"], [F.desc("id")])) == expected


def test_merge_intervals_respects_max_gap_and_handles_nested_intervals(spark):
    intervals = [
        ("a", 0, 10),
        ("a", 1, 2),
        ("a", 12, 13),
        ("a", 16, 16),
        ("a", 16, 16),
        ("b", 11, 11),
    ]
    df = make_df(spark, "key string, first bigint, last bigint", intervals)
    merged_df = merge_intervals(df, ["key"], "first", "last", F.lit(2), F.count("*"))
    assert rows_of(merged_df) == [("a", 0, 13, 3), ("a", 16, 16, 2), ("b", 11, 11, 1)]


def test_precomputed_row_count_does_not_change_sample(spark):
    df = spark.range(50_000)
    assert collect_sample(df, 100, 50_000) == collect_sample(df, 100)
