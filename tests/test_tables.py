"""Test atomic commits, idempotent writes and compaction of Parquet tables."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tagtide.sources import tables
from tagtide.sources.folders import FileSystem
from tagtide.sources.tables import KeyedTable, RollupTable, Table, save
from tests.support import rows_of, make_df

SCHEMA = "key string, value bigint"


@pytest.fixture
def early_compaction(monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 2)


def test_append_is_idempotent_per_commit_label(spark, tmp_path):
    for label, value in [("q-11", 1), ("q-11", 2), ("11", 3), ("q-1", 4)]:
        Table(spark, str(tmp_path), SCHEMA).append(
            make_df(spark, SCHEMA, [("a", value)]), label
        )
    assert rows_of(spark.read.parquet(str(tmp_path)).select("value")) == [
        (1,),
        (3,),
        (4,),
    ]


def test_writer_lists_commits_only_after_another_writer_commits(spark, tmp_path):
    writer_a, writer_b = (Table(spark, str(tmp_path), "id bigint") for _ in range(2))
    writer_a.append(spark.range(1), "a")
    with patch.object(FileSystem, "_glob", side_effect=AssertionError("listed")):
        writer_a.append(spark.range(1), "a").append(spark.range(1), "b")
    writer_b.append(spark.range(1), "c")
    writer_a.append(spark.range(1), "c").append(spark.range(1), "d")
    assert writer_a.labels() == ["a", "b", "c", "d"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint").replace(spark.range(2))
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows_of(table.read()) == [(0,), (1,)]


def test_overwrite_preserves_open_readers_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    previous_df = save(spark.range(1), str(tmp_path))
    assert rows_of(save(spark.range(5, 6), str(tmp_path))) == [(5,)]
    assert rows_of(previous_df) == [(0,)]
    assert (tmp_path / "notes.txt").exists()


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    Table(spark, str(tmp_path), "id bigint").replace(spark.range(1), "earlier")
    table = Table(spark, str(tmp_path), "id bigint")
    for version in "abcd":
        table.replace(spark.range(1), version)
    commit_dirs = sorted(tmp_path.glob("commit=*"))
    assert [path.name.split("-")[-1] for path in commit_dirs] == ["earlier", "c", "d"]
    assert table.live_folders() == [str(commit_dirs[-1])]


@pytest.mark.usefixtures("early_compaction")
def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng, expected = Random(0), {}
    for version in range(13):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        *upserted_keys, deleted_key = rng.sample("abcdef", 3)
        changes = dict.fromkeys(upserted_keys, rng.choice([version, None]))
        table.upsert(
            make_df(spark, SCHEMA, changes.items()),
            delete=make_df(spark, "key string", [(deleted_key,)]),
        )
        expected |= changes
        expected.pop(deleted_key, None)
        assert rows_of(table.read()) == sorted(expected.items())
    assert len(table.labels()) == 3


def test_upsert_deletes_keys_matching_delete_condition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1), (None, 1)]))
    changes_df = make_df(
        spark, SCHEMA, [("a", 0), ("b", None), ("d", 2), ("e", 0), (None, 0)]
    )
    table.upsert(changes_df, delete=F.col("value") == 0)
    assert rows_of(table.read()) == [("b", None), ("c", 1), ("d", 2)]


@pytest.mark.usefixtures("early_compaction")
def test_rollup_table_aggregates_across_commits(spark, tmp_path):
    table = RollupTable(
        spark, str(tmp_path), SCHEMA, {"value": F.sum}, partition_by=["key"]
    )
    for version in range(1, 8):
        for _ in range(2):
            table.append(
                make_df(spark, SCHEMA, [("a", version), (None, 1)]), f"batch{version}"
            )
    assert rows_of(table.read()) == [(None, 7), ("a", 28)]
