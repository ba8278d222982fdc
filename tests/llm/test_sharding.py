"""Test sharding against an exhaustive search for the optimal shard boundaries."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, groupby
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tagtide.llm.queries import document_shards
from tagtide.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, write_tables
from tests.support import plan_text, rows_of, make_df, read_input_rows

SCHEMA = "id bigint, key string, size bigint"


def optimal_max_shard_size(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split]) for split in range(end + 1)
            )
            for end, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_optimal_contiguous_shards(rows, num_shards):
    """Assert that (shard, slot, group, size) rows form contiguous, optimally balanced shards."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    rows = sorted(rows, key=lambda row: row[:2])
    for shard_id, slot, _, size in rows:
        slots_by_shard[shard_id].append(slot)
        shard_sizes[shard_id] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    run_sizes = [
        sum(row[3] for row in run)
        for _, run in groupby(rows, lambda row: (row[0], row[2]))
    ]
    assert len(run_sizes) == len({row[2] for row in rows})
    assert list(slots_by_shard) == list(range(min(num_shards, len(run_sizes))))
    assert max(shard_sizes.values()) == optimal_max_shard_size(run_sizes, num_shards)


def shard(df, num_shards, **options):
    return assign_shards(
        df, num_shards, F.col("size"), F.col("key"), F.col("id"), **options
    )


def test_documents_are_optimally_balanced_across_eight_shards(
    spark, sample_dir, tmp_path
):
    texts = [
        row["text"] for row in read_input_rows(sample_dir, "documents")[:400]
    ] + EDGE_CASE_TEXTS * 2
    result = document_shards(spark, write_tables(tmp_path, documents=enumerate(texts)))
    rows = rows_of(result)
    encoded = [(text or "").encode() for text in texts]
    assert [(*row[:4], row[6]) for row in rows] == [
        (doc_id, len(text) + 1, crc32(text), "bytes", None)
        for doc_id, text in enumerate(encoded)
    ]
    assert_optimal_contiguous_shards(
        [(*row[4:6], encoded[row[0]], row[1]) for row in rows], 8
    )
    assert not re.search("Python|Pandas|Arrow", plan_text(result))


@pytest.mark.parametrize(
    ("groups", "shards", "hot"), [(200, 40, 0), (200, 8, 100), (3, 8, 0), (9, 1, 0)]
)
def test_boundary_search_is_exact_across_pages(spark, groups, shards, hot):
    rng = Random(groups)
    rows = [(i, str(i), rng.choice([1, 5, 5, 60, 900])) for i in range(groups)]
    rows += [(-1, "hot", 200)] * hot
    result = shard(make_df(spark, SCHEMA, rows), shards, page_groups=4)
    assert_optimal_contiguous_shards(
        rows_of(result.select("shard", "slot", "key", "size")), shards
    )


@pytest.mark.parametrize("hot_size", [1, 10**8])
def test_spark_job_count_stays_well_below_shard_count(spark, hot_size):
    size_col = F.when(F.col("id") == 0, hot_size).otherwise(
        F.pmod(F.hash("id"), F.lit(900)) + 1
    )
    df = spark.range(100_000).withColumns({"key": F.col("id"), "size": size_col})
    sc = spark.sparkContext
    job_group = f"many shards beside {hot_size}"
    sc.setJobGroup(job_group, job_group)
    try:
        result = shard(df, 1000)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) < 100
    assert rows_of(result.select("shard").distinct()) == [
        (shard_id,) for shard_id in range(1000)
    ]


def test_write_shards_handles_edge_cases_and_column_name_collisions(spark, tmp_path):
    rows = [(None, None, None, "a", "b", 1)] * 3 + [(1, "x", -5, "c", "d", 2)]
    result = shard(
        make_df(spark, f"{SCHEMA}, hash string, `row.no` string, slot int", rows), 2
    )
    write_shards(result, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(written_df.drop("shard")) == [
        *[(None, None, None, "a", "b", slot) for slot in range(3)],
        (1, "x", -5, "c", "d", 0),
    ]
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
