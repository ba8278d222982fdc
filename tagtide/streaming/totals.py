"""All-time token totals that never expire, with checkpoint recovery and custom SQL queries."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tokens import classify_token
from tagtide.operators.occurrences import (
    ENVELOPE_TOPICS,
    envelope_tokens,
    literal_hashtags,
    tokens,
)
from tagtide.operators.ranking import count_by
from tagtide.sources.catalog import read_table, stream_table
from tagtide.sources.tables import KeyedTable, Table, create_empty_df
from tagtide.streaming.job import StreamJob
from tagtide.streaming.replay import replay, get_time_range
from tagtide.workspace import new_run_folder

TOTALS_SCHEMA = "kind string, token string, frequency bigint"

FREQUENCY_HISTOGRAM_SQL = """
SELECT kind, frequency, count(*) AS token_count
FROM totals
GROUP BY kind, frequency
"""


class RunningTotals(StreamJob):
    """Maintains the `totals` table, upserting only the tokens updated by each batch.

    By default, the source contains envelopes from the topics in `routes`. For other sources, pass
    a `find_tokens` function that returns one `token` row per occurrence.
    """

    output_mode = "update"
    fixed_options = ("routes",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        find_tokens: Callable[[DataFrame], DataFrame] | None = None,
        routes: Mapping[str, str] = ENVELOPE_TOPICS,
    ):
        super().__init__(spark, folder)
        self.routes = dict(routes)
        self.find_tokens = find_tokens or partial(envelope_tokens, topics=self.routes)
        self.totals = KeyedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, ["kind", "token"]
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        return count_by(self.find_tokens(source_df), "token").withColumn(
            "kind", classify_token("token")
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.totals.upsert(batch_df, label)

    def result(self) -> DataFrame:
        """Return the all-time `frequency` of every token."""
        return self.totals.read()


class ContinuousSqlQuery(StreamJob):
    """Runs the SQL in `question` after each batch of posts and overwrites the `answer` table.

    The query can read the all-time counts from the table `totals(kind, token, frequency)`.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, question: str):
        super().__init__(spark, folder)
        self.question = question
        # Analyze the query against empty input to fail fast on invalid SQL and infer its schema.
        result_schema = self._ask(create_empty_df(spark, TOTALS_SCHEMA)).schema
        self.answer = Table(spark, f"{folder}/answer", result_schema)

    def plan(self, source_df: DataFrame) -> DataFrame:
        return count_by(tokens(source_df), "kind", "token")

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.answer.replace(self._ask(batch_df), label)

    def result(self) -> DataFrame:
        """Return the latest query result."""
        return self.answer.read()

    def _ask(self, totals_df: DataFrame) -> DataFrame:
        # Use a CTE rather than a temporary view to avoid name collisions with other jobs.
        escaped_sql = (
            self.question.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        )
        statement = (
            f"WITH totals AS (SELECT * FROM {{rows}}) SELECT * FROM (\n{escaped_sql}\n)"
        )
        # `sql` uncaches any DataFrame passed to it; the no-op filter keeps the batch cached.
        return self.spark.sql(statement, rows=totals_df.filter(F.lit(True)))


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the envelope topics and return the all-time total for each token."""
    job = RunningTotals(spark, new_run_folder(spark, "running_totals"))
    return job.catch_up(stream_table(spark, data_dir, "envelope_records")).result()


def stream_batch_sql(
    spark: SparkSession, data_dir: str, question: str = FREQUENCY_HISTOGRAM_SQL
) -> DataFrame:
    """Return the final result of a continuous SQL query, by default a token frequency histogram."""
    job = ContinuousSqlQuery(
        spark, new_run_folder(spark, "standing_question"), question
    )
    return job.catch_up(stream_table(spark, data_dir, "posts")).result()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag totals after stopping halfway through the text topic and after resuming."""
    folder = new_run_folder(spark, "resumed_totals")
    records_df = read_table(spark, data_dir, "text_records").select(
        "sent_at", "record_value"
    )
    start, end = get_time_range(records_df, "sent_at")
    slice_expr = (2 * F.unix_micros("sent_at") >= start + end).cast("int")
    # Each half runs in a new job instance, so state is recovered only from the checkpoint.
    at_stop_df, final_df = [
        RunningTotals(spark, folder, literal_hashtags).catch_up(stream_df).result()
        for stream_df in replay(records_df, slice_expr, 2, f"{folder}/source")
    ]
    baseline_df = at_stop_df.select(
        "token", F.col("frequency").alias("frequency_at_stop")
    )
    comparison_df = final_df.join(baseline_df, "token", "left").fillna(
        {"frequency_at_stop": 0}
    )
    return comparison_df.select("token", "frequency_at_stop", "frequency")
