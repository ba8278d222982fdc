"""Test every built-in query against its reference SQL and on empty tables."""

import re
from pathlib import Path

import pytest

from tagtide.queries import get_builtin_queries
from tagtide.standard_sql import get_reference_sql
from tests.support import assert_same_rows, connect_duckdb, plan_text

QUERIES = get_builtin_queries()
CATALOGUE = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def assert_matches_reference_sql(spark, data_dir, name):
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(get_reference_sql(QUERIES[name])).to_arrow_table()
    assert len(expected) > 0
    result_df = QUERIES[name](spark, data_dir)
    assert_same_rows(result_df.toArrow(), expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text(result_df)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference_sql(spark, data_dir, name)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "account_mention_totals",
        "coordinated_posting",
        "keyword_hourly_volume",
        "keyword_leaderboards",
        "retract_deleted_posts",
        "similar_audience_hashtags",
        "stream_early_reposts",
        "stream_subscription_routing",
    ],
)
def test_query_matches_reference_sql_without_broadcasts(spark, awkward_dir, name):
    assert_matches_reference_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_returns_documented_columns_and_no_rows(
    spark, empty_dir, name
):
    result_df = QUERIES[name](spark, empty_dir)
    assert result_df.collect() == []
    assert (
        f"| `{name}` | {QUERIES[name].__doc__} | {', '.join(result_df.columns)} |"
        in CATALOGUE
    )
