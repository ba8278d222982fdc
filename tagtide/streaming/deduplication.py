"""Token totals over deduplicated posts, handling repeated and out-of-order deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tokens import TOKENS, classify_token
from tagtide.operators.occurrences import tokens
from tagtide.sources.catalog import stream_table
from tagtide.sources.tables import RollupTable, Table
from tagtide.streaming.job import StreamJob
from tagtide.streaming.totals import TOTALS_SCHEMA
from tagtide.workspace import new_run_folder


class DistinctPostTotals(StreamJob):
    """Counts each post's tokens once, using the delivery with the earliest `received_at`.

    `dropDuplicates` would keep whichever delivery is read first, so the state store tracks the
    earliest one per post instead. If it arrives after another was counted, the superseded tokens
    are looked up in the `counted` table and retracted. Other batches do not read that table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._changes = RollupTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, {"frequency": F.sum}
        )
        self._counted = Table(
            spark,
            f"{folder}/counted",
            "post_id bigint, received_at timestamp, text string",
            compact=True,
        )

    def plan(self, source: DataFrame) -> DataFrame:
        # In a stream this is the checkpointed micro-batch timestamp, so it identifies the batch.
        batch_ts = F.current_timestamp()
        deliveries = source.select(
            "post_id",
            "received_at",
            batch_ts.alias("batch"),
            F.concat_ws(" ", TOKENS.find("text")).alias("text"),
        )
        posts = deliveries.groupBy("post_id").agg(
            F.min(F.struct("received_at", "batch", "text")).alias("earliest"),
            (F.min("batch") != F.max("batch")).alias("seen_before"),
        )
        changed_posts = posts.filter(F.col("earliest.batch") == batch_ts)
        return changed_posts.select("post_id", "earliest.*", "seen_before").drop(
            "batch"
        )

    def write_batch(self, rows: DataFrame, label: str) -> None:
        changelog = rows.select("text", F.lit(1).alias("sign"))
        updated_ids = rows.filter("seen_before").select("post_id")
        if not updated_ids.isEmpty():
            history = self._counted.read().join(updated_ids, "post_id", "left_semi")
            earliest_text = F.min_by("text", "received_at").alias("text")
            retractions = history.groupBy("post_id").agg(earliest_text)
            changelog = changelog.union(retractions.select("text", F.lit(-1)))
        deltas = (
            tokens(changelog, "sign")
            .groupBy("token")
            .agg(F.sum("sign").alias("frequency"))
        )
        # Write the totals first, because their deltas depend on the previous state of `counted`.
        self._changes.append(deltas.withColumn("kind", classify_token("token")), label)
        self._counted.append(rows, label)

    def result(self) -> DataFrame:
        """Return the current `frequency` of every token in the deduplicated posts."""
        return self._changes.read().filter(F.col("frequency") > 0)


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag and mention totals over the streamed archive, deduplicated by post."""
    job = DistinctPostTotals(spark, new_run_folder(spark, "distinct_post_totals"))
    return job.catch_up(stream_table(spark, data_dir, "posts")).result()
