"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tagtide.functions.clock import is_on_days, utc_date
from tagtide.operators.matching import SubscriptionIndex
from tagtide.plans import leaderboards, snapshots, topic_logs, vocabulary
from tagtide.plans.feed import find_rejects
from tagtide.plans.subscriptions import keyword_hourly_volume, subscription_leaderboards
from tagtide.sources.catalog import read_table
from tagtide.sources.tables import KeyedTable
from tagtide.workspace import new_run_folder
from tests.support import executed_plan, make_input_df, post, rows_of, session_settings


def test_leaderboard_prunes_columns_pushes_down_filters_and_avoids_global_sort(
    spark, sample_dir
):
    plan = executed_plan(leaderboards.top_hashtags(spark, sample_dir))
    assert "ReadSchema: struct<lang:string,text:string>" in plan
    assert "EqualTo(lang,en)" in plan
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_window_group_limit_is_applied_before_shuffle(spark, large_sample_dir):
    plan = executed_plan(
        leaderboards.language_day_leaderboards(spark, large_sample_dir)
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_payload_is_parsed_once_for_all_validation_checks(spark, sample_dir):
    plan = executed_plan(find_rejects(read_table(spark, sample_dir, "feed_messages")))
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        snapshots.snapshot_count_resets,
        snapshots.snapshot_rank_changes,
        topic_logs.retry_inflation,
    ],
)
def test_previous_row_lookup_scans_log_once(spark, sample_dir, query):
    assert executed_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_token_index_prunes_partitions_by_day_and_kind(spark, sample_dir):
    index_df = vocabulary.extract_tokens(spark, sample_dir)
    plan = executed_plan(index_df.filter("day = '2024-02-27' AND kind = 'mention'"))
    assert re.search(r"PartitionFilters: \[isnotnull\(day.*isnotnull\(kind", plan)


def test_date_filter_is_pushed_down_to_file_scan(spark, sample_dir):
    days = [date(2024, 2, 27), date(2024, 2, 29), date(2024, 3, 1)]
    posts_df = read_table(spark, sample_dir, "posts").filter(
        is_on_days("received_at", days)
    )
    days_df = posts_df.select(utc_date("received_at")).distinct()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(received_at" in executed_plan(
        days_df
    )
    assert rows_of(days_df) == [(day,) for day in days]


def test_small_subscriptions_are_broadcast(spark, sample_dir):
    assert "BroadcastHashJoin" in executed_plan(
        subscription_leaderboards(spark, sample_dir)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_large_subscriptions_use_sort_merge_join(spark, sample_dir):
    assert "SortMergeJoin" in executed_plan(
        subscription_leaderboards(spark, sample_dir)
    )


def test_long_keyword_list_builds_compact_index_without_per_row_regex(spark):
    keywords = [f"word{i} more" for i in range(400)]
    subscription = {"subscription_id": 1, "keywords": keywords}
    index = SubscriptionIndex(make_input_df(spark, "subscriptions", [subscription]))
    assert sum(
        len(str(tuple(row))) for row in index.entries.rows.collect()
    ) < 100 * len(keywords)
    posts = [*[post(1, "word0 more, word399 more")] * 2, post(2, "word399 moreover")]
    matches_df = index.match(make_input_df(spark, "posts", posts)).select("post_id")
    assert rows_of(matches_df) == [(1,), (1,)]
    assert not re.search("RLIKE|REGEXP_LIKE", executed_plan(matches_df), re.IGNORECASE)


def test_keyword_hour_grid_is_not_partitioned_by_day_alone(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = executed_plan(keyword_hourly_volume(spark, sample_dir))
    assert not re.search(r"hashpartitioning\(day#\d+, \d+\)", plan)


def test_keyed_table_read_avoids_shuffle_after_small_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, version int", ["id"])
    for version, row_count in enumerate([1000, 3]):
        table.upsert(spark.range(row_count).withColumn("version", F.lit(version)))
    plan = executed_plan(table.read().filter("id > 1"))
    assert "Exchange hashpartitioning" not in plan
    assert "GreaterThan(id,1)" in plan


def test_intermediate_results_use_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_run_folder(spark, "run")


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_run_folder(cluster_session, "run")
