"""Fan-out of a single post stream to all stored subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.matching import SubscriptionIndex
from tagtide.sources.catalog import read_table, stream_table
from tagtide.sources.tables import Table
from tagtide.streaming.job import StreamJob
from tagtide.workspace import new_run_folder


class SubscriptionDelivery(StreamJob):
    """Appends one delivery per matching (post, subscription) pair.

    Output is split into `buckets` partitions by subscription id. A subscriber reads only its own
    bucket, and the number of files per batch does not grow with the number of subscriptions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscriptions: DataFrame,
        buckets: int = 16,
    ):
        super().__init__(spark, folder)
        self.buckets = buckets
        self._index = SubscriptionIndex(subscriptions)
        self._deliveries = Table(
            spark,
            f"{folder}/deliveries",
            "subscription_id bigint, post_id bigint, received_at timestamp, by_keyword boolean, "
            "bucket bigint",
            partition_by=["bucket"],
        )

    def plan(self, source: DataFrame) -> DataFrame:
        return source.select("post_id", "received_at", "lang", "lon", "lat", "text")

    def write_batch(self, rows: DataFrame, label: str) -> None:
        bucket = F.pmod("subscription_id", F.lit(self.buckets))
        self._deliveries.append(
            self._index.match(rows).withColumn("bucket", bucket), label
        )

    def result(self) -> DataFrame:
        """Return the deliveries of all subscriptions."""
        return self._deliveries.read().drop("bucket")

    def deliveries_of(self, subscription_id: int) -> DataFrame:
        """Return the deliveries of one subscription, reading only its bucket."""
        bucket = self._deliveries.read().filter(
            F.col("bucket") == subscription_id % self.buckets
        )
        return bucket.filter(F.col("subscription_id") == subscription_id).drop("bucket")


def stream_subscription_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the streamed archive to the stored subscriptions and return the deliveries."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    job = SubscriptionDelivery(
        spark, new_run_folder(spark, "deliveries"), subscriptions
    )
    return job.catch_up(stream_table(spark, data_dir, "posts")).result()
