"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.sources.catalog import SCHEMAS, table_path
from tagtide.sources.tables import Table

START = datetime(2024, 2, 26, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    """Return `START` plus an offset given as `timedelta` keyword arguments."""
    return START + timedelta(**offset)


def post(post_id: int, text: str | None, **overrides: Any) -> dict[str, Any]:
    """Build a post row, by default in English, created at `START` and received with no delay."""
    ts = overrides.get("ts", START)
    defaults = {
        "ts": ts,
        "received_at": ts or START,
        "user_id": 1,
        "screen_name": "someone",
    }
    return {"post_id": post_id, "text": text, "lang": "en", **defaults, **overrides}


def messages(payloads: Iterable[str | None], first_id: int = 1) -> list[dict[str, Any]]:
    """Build feed message rows received one second apart."""
    return [
        {
            "message_id": msg_id,
            "received_at": timestamp_at(seconds=msg_id),
            "payload": payload,
        }
        for msg_id, payload in enumerate(payloads, first_id)
    ]


def make_record(
    topic: str, offset_no: int, value: str | bytes | None, **overrides: Any
) -> dict[str, Any]:
    """Build a topic record, in partition 0 by default."""
    encoded = value.encode() if isinstance(value, str) else value
    position = {"topic": topic, "partition_no": 0, "offset_no": offset_no}
    return {**position, "sent_at": START, "record_value": encoded, **overrides}


def make_arrow_table(table_name: str, rows: list[dict[str, Any]]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: list[dict[str, Any]]
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_envelopes(
    *texts: str, topic: str = "hashtag", first_offset: int = 0
) -> list[dict[str, Any]]:
    """Build records with consecutive offsets, each wrapping a text in a JSON envelope."""
    values = [json.dumps({"text": text}) for text in texts]
    return [
        make_record(topic, offset_no, value)
        for offset_no, value in enumerate(values, first_offset)
    ]


def make_raw_post(text: str, **overrides: Any) -> str:
    """Serialize an English post as a JSON feed payload."""
    return json.dumps(
        {"text": text, "lang": "en", "user": {"screen_name": "someone"}, **overrides}
    )


def read_input_rows(data_dir: str, table_name: str) -> list[dict[str, Any]]:
    """Read an input table without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def append_input_file(
    data_dir: Path, table_name: str, rows: list[dict[str, Any]]
) -> Path:
    """Add a Parquet file to an input table's directory and return its path."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a staging path and rename so a running stream never reads a partial file.
    staging_path = table_dir / "_landing"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    return staging_path.rename(
        table_dir / f"{datetime.now(UTC).timestamp():.6f}.parquet"
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def reference_tokenize(text: str | None, prefixes: str = "#") -> list[str]:
    """Extract prefixed tokens with a naive pure-Python reference implementation."""
    return [
        word
        for word in (text or "").split(" ")
        if len(word) >= 3 and word[0] in prefixes
    ]


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return a result as sorted tuples, with nulls first and timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def plan_text(result: DataFrame) -> str:
    """Return a query's physical plan, which is the final adaptive plan once it has run."""
    with redirect_stdout(StringIO()) as output:
        result.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]


def executed_plan(result: DataFrame) -> str:
    """Run a query and return its physical plan."""
    result.toArrow()
    return plan_text(result)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _same(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-100)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    schemas = [
        [(field.name, _type_name(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(rows_of(actual), rows_of(expected), strict=True):
        assert all(map(_same, row, expected_row)), f"{row} instead of {expected_row}"


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing all executors by removing every shuffle output and cached block."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


class InjectedCrash(Exception):
    """A failure deliberately injected by a test."""


@contextmanager
def crash_after_each_commit() -> Iterator[None]:
    """Simulate a process crash by raising `InjectedCrash` after each successful table commit."""
    original_publish = Table._publish

    def publish_then_crash(*args: Any) -> None:
        original_publish(*args)
        raise InjectedCrash

    with patch.object(Table, "_publish", publish_then_crash):
        yield


def run_with_injected_crashes(run_job: Callable[[], Any]) -> int:
    """Retry `run_job` until it succeeds, crashing after each new commit; return the crash count."""
    with crash_after_each_commit():
        for num_crashes in range(30):
            try:
                run_job()
            except (InjectedCrash, StreamingQueryException) as error:
                if InjectedCrash.__name__ not in f"{error!r} {error}":
                    raise
            else:
                return num_crashes
    raise AssertionError("The job keeps committing.")
