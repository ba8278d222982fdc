"""Input tables and their declared schemas.

Each table is stored in the data directory as `<name>.parquet`, either a file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

RECORD_SCHEMA = (
    "offset_no bigint, topic string, partition_no bigint, sent_at timestamp, "
    "record_key binary, record_value binary"
)

TOPIC_LOGS = ("envelope_records", "text_records", "snapshot_records", "keyed_records")

POST_SCHEMA = (
    "post_id bigint, ts timestamp, received_at timestamp, user_id bigint, "
    "screen_name string, lang string, lon double, lat double, text string, "
    "extended_tweet struct<full_text: string>, retweeted_id bigint, "
    "retweeted_status struct<text: string, extended_tweet: struct<full_text: string>>"
)

SCHEMAS = {
    "posts": POST_SCHEMA,
    "campaign_posts": POST_SCHEMA,
    "feed_messages": "message_id bigint, received_at timestamp, payload string",
    "saved_totals": "token string, frequency bigint",
    "subscriptions": (
        "subscription_id bigint, keywords array<string>, languages array<string>, "
        "west double, south double, east double, north double"
    ),
    **dict.fromkeys(TOPIC_LOGS, RECORD_SCHEMA),
}

BATCH_BYTES_SETTING = "spark.tagtide.batchBytes"
BATCH_BYTES_PER_CORE = 512 * 2**20


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch; the default scales with cluster parallelism."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def create_file_stream_reader(
    spark: SparkSession, tolerate_loss: bool = False
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in size-limited micro-batches.

    With `tolerate_loss`, files that are deleted before they are read are skipped.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=get_batch_bytes(spark),
        ignoreMissingFiles=tolerate_loss,
        # By default, Spark ignores new files whose timestamp is over a week behind the latest file.
        maxFileAge="36500d",
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    tolerate_loss: bool = False,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a table in place as a stream, including files that are added to it later.

    Existing files are unordered. Jobs that need chronologically ordered batches should set
    `whole_backlog` to read them all in a single micro-batch.
    """
    reader = create_file_stream_reader(spark, tolerate_loss)
    if whole_backlog:
        reader = reader.option("maxBytesPerTrigger", 2**62)
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.schema(SCHEMAS[name]).parquet(table_path(data_dir, f"{{{name}}}"))
