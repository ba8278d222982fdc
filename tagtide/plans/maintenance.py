"""Incremental maintenance of the all-time totals, post archive and daily count tables.

Every operation is idempotent, so it is safe to retry after a failure or to rerun by mistake.
"""

import logging
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import is_on_days, start_of_day, utc_date
from tagtide.functions.json_values import integer_at
from tagtide.operators.joins import LookupTable, lookup_join
from tagtide.operators.occurrences import filter_dated_posts, envelope_tokens, tokens
from tagtide.operators.ordered import merge_intervals, offset_block
from tagtide.operators.projection import with_computed, with_parsed_payload
from tagtide.operators.ranking import count_by
from tagtide.sources.catalog import SCHEMAS, read_table
from tagtide.sources.feed import to_post_struct
from tagtide.sources.tables import KeyedTable, RollupTable, Table, save
from tagtide.workspace import cached, new_run_folder

log = logging.getLogger(__name__)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "kept"

_SEED = "seed"


def _upsert_outcome(before: Column) -> Column:
    """Label a changed row `updated` if its key was in the seed data, otherwise `inserted`."""
    return (
        F.when(before.isin(UNCHANGED, UPDATED), UPDATED)
        .otherwise(INSERTED)
        .alias("outcome")
    )


class MergedTotals:
    """All-time totals, seeded from saved totals and updated incrementally from the envelope topics.

    Each merge records the offset ranges it adds, so records may arrive out of order.
    """

    _BLOCK = ("topic", "partition_no", "block")
    _OFFSETS_PER_BLOCK = 4096

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "token string, frequency bigint, outcome string",
            ["token"],
        )
        self._ranges = Table(
            spark,
            f"{folder}/ranges",
            "merge_no bigint, attempt_no bigint, topic string, partition_no bigint, block bigint, "
            "ranges array<struct<first: bigint, last: bigint>>",
            compact=True,
        )

    def read(self) -> DataFrame:
        """Return each `token` with its `frequency` and its `outcome` relative to the seed."""
        return self._totals.read()

    def merged_offsets(self) -> DataFrame:
        """Return the `first` and `last` offset of each range included in the totals."""
        partition_cols = self._BLOCK[:-1]
        ranges = self._merged().select(*partition_cols, F.inline("ranges"))
        return merge_intervals(ranges, partition_cols, "first", "last", F.lit(1))

    def seed(self, saved_totals: DataFrame) -> Self:
        """Initialize the table from `saved_totals`, unless it already exists."""
        if self._totals.last_commit() is None:
            self._totals.upsert(
                saved_totals.withColumn("outcome", F.lit(UNCHANGED)), _SEED
            )
        return self

    def _merged(self) -> DataFrame:
        """Return each block's offset `ranges` from the latest attempt of every committed merge."""
        last_commit = self._totals.last_commit()
        committed_ranges = self._ranges.read().filter(
            F.col("merge_no") <= (last_commit.number if last_commit else 0)
        )
        latest_attempts = committed_ranges.groupBy("merge_no").agg(
            F.max("attempt_no").alias("attempt_no")
        )
        valid_ranges = committed_ranges.join(latest_attempts, "attempt_no", "left_semi")
        return valid_ranges.groupBy(*self._BLOCK).agg(
            F.flatten(F.collect_list("ranges")).alias("ranges")
        )

    def merge(self, records: DataFrame) -> Self:
        """Add the token counts of the `records` whose offsets have not been merged yet."""
        offset_no = F.col("offset_no")
        in_ranges = F.exists(
            "ranges", lambda interval: offset_no.between(interval.first, interval.last)
        )
        bucketed = records.withColumn("block", offset_block(self._OFFSETS_PER_BLOCK))
        with_ranges = lookup_join(bucketed, self._merged(), self._BLOCK, "left")
        new_offsets = with_ranges.filter(F.col("ranges").isNull() | ~in_ranges).select(
            *self._BLOCK, offset_no.alias("first"), offset_no.alias("last")
        )
        new_ranges = LookupTable(
            merge_intervals(new_offsets, self._BLOCK, "first", "last", F.lit(1))
            .groupBy(*self._BLOCK)
            .agg(
                F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges")
            ),
            digest=F.hex(F.bit_xor(F.xxhash64(*self._BLOCK, "ranges"))),
        )
        if not new_ranges.count:
            return self
        # Write the offset ranges first. They take effect only once the totals are committed under
        # the same merge number, so a failure between the two writes changes neither.
        commit_numbers = {
            "merge_no": self._totals.next_number(),
            "attempt_no": self._ranges.next_number(),
        }
        merge_id = f"{commit_numbers['merge_no']}-{new_ranges.metrics['digest']}"
        last_attempt = self._ranges.last_commit()
        if not (last_attempt and last_attempt.label.startswith(f"{merge_id}-")):
            commit_cols = {
                name: F.lit(number).cast("long")
                for name, number in commit_numbers.items()
            }
            label = f"{merge_id}-{commit_numbers['attempt_no']}"
            self._ranges.append(new_ranges.rows.withColumns(commit_cols), label)

        new_records = new_ranges.join(bucketed, self._BLOCK).filter(in_ranges)
        increments = (
            envelope_tokens(new_records)
            .groupBy("token")
            .agg(F.count("*").alias("added"))
        )
        updates = increments.join(self.read(), "token", "left").select(
            "token",
            (F.coalesce("frequency", F.lit(0)) + F.col("added")).alias("frequency"),
            _upsert_outcome(F.col("outcome")),
        )
        self._totals.upsert(updates, merge_id)
        return self


class CurrentPosts:
    """The archive deduplicated to the latest version of each post, from the archive or the feed."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SCHEMAS['posts']}, message_id bigint, outcome string"
        self._posts = KeyedTable(spark, f"{folder}/posts", schema, ["post_id"])
        self._set_aside = KeyedTable(
            spark, f"{folder}/set_aside", SCHEMAS["feed_messages"], ["message_id"]
        )

    def read(self) -> DataFrame:
        """Return the archive columns, `message_id` (null for archive rows) and `outcome`."""
        return self._posts.read()

    def set_aside(self) -> DataFrame:
        """Return the feed messages that were not posts."""
        return self._set_aside.read()

    def seed(self, posts: DataFrame) -> Self:
        """Initialize the table with each archived post's latest version, unless it already exists."""
        if self._posts.last_commit() is None:
            latest_posts = self._latest(
                posts.withColumn("message_id", F.lit(None).cast("long"))
            )
            self._posts.upsert(
                latest_posts.withColumn("outcome", F.lit(UNCHANGED)), _SEED
            )
        return self

    def merge(self, messages: DataFrame) -> Self:
        """Upsert feed posts. Ties on `received_at` prefer the feed, then the higher `message_id`."""
        post = F.col("post")
        is_post = post.post_id.isNotNull() & post.text.isNotNull()
        parsed = with_computed(
            with_parsed_payload(messages), post=to_post_struct(F.col("document"))
        ).select(
            "message_id",
            "received_at",
            F.when(is_post, post).alias("post"),
            F.when(~is_post, F.col("payload")).alias("payload"),
        )
        with cached(parsed):
            self._set_aside.upsert(parsed.filter(F.col("post").isNull()))
            feed_posts = parsed.filter(F.col("post").isNotNull())
            incoming = self._latest(
                feed_posts.select("message_id", "received_at", "post.*")
            )
            # Archive rows have a null message id, which sorts below every other id.
            version = F.struct("received_at", "message_id")
            existing = self.read().select("post_id", version.alias("stored"), "outcome")
            updates = incoming.join(existing, "post_id", "left").filter(
                F.col("stored").isNull() | (version > F.col("stored"))
            )
            self._posts.upsert(
                updates.withColumn("outcome", _upsert_outcome(F.col("outcome")))
            )
        return self

    @staticmethod
    def _latest(post_versions: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("*"), F.struct("received_at", "message_id")).alias(
            "latest"
        )
        return post_versions.groupBy("post_id").agg(latest).select("latest.*")


def apply_delete_notices(
    posts: DataFrame, messages: DataFrame, archive_path: str
) -> DataFrame:
    """Write `posts` excluding those deleted by the feed, and report the affected token counts.

    Returns `kind`, `token`, the `retracted` occurrences and the remaining `frequency`.
    """
    # Parse only payloads that contain "delete" or a Unicode escape that could encode part of it.
    payload = F.col("payload")
    candidates = with_parsed_payload(
        messages.filter(payload.contains("delete") | payload.contains("\\u00"))
    )
    post_ids = candidates.select(
        integer_at(F.col("document"), "delete.post_id").alias("post_id")
    )
    deleted_ids = post_ids.dropna().distinct().withColumn("deleted", F.lit(True))
    flagged_posts = lookup_join(posts, deleted_ids, ["post_id"], "left")
    is_retained = F.col("deleted").isNull()
    save(flagged_posts.filter(is_retained).drop("deleted"), archive_path)

    counts = (
        tokens(flagged_posts, "deleted")
        .groupBy("kind", "token")
        .agg(
            F.count("deleted").alias("retracted"),
            F.count_if(is_retained).alias("frequency"),
        )
    )
    return counts.filter(F.col("retracted") > 0)


class DailyCounts:
    """Token counts by creation date, loaded incrementally by arrival date.

    Each load is one commit, partitioned by creation date. Late-arriving posts therefore update
    an earlier day without rewriting it, and reading a day scans only that day's partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._counts = RollupTable(
            spark,
            f"{folder}/counts",
            "day date, kind string, token string, frequency bigint, last_load date",
            folds={"frequency": F.sum, "last_load": F.max},
            partition_by=["day"],
            compact=False,
        )
        self._undated = Table(spark, f"{folder}/quarantine", SCHEMAS["posts"])
        self._loads = Table(spark, f"{folder}/loads", "load date, loaded_rows bigint")

    def read(self) -> DataFrame:
        """Return the `frequency` per day, kind and token, and the `last_load` that updated it."""
        return self._counts.read()

    def quarantined(self) -> DataFrame:
        """Return the posts that could not be counted because they have no creation time."""
        return self._undated.read()

    def missed(self, posts: DataFrame) -> DataFrame:
        """Return each `load` date that has since gained rows in `posts`, counted as `missed_rows`."""
        posts_by_load = posts.filter(self._is_loaded()).groupBy(
            utc_date("received_at").alias("load")
        )
        missed_rows = (F.col("count") - F.col("loaded_rows")).alias("missed_rows")
        count_diffs = (
            posts_by_load.count()
            .join(self._loads.read(), "load")
            .select("load", missed_rows)
        )
        return count_diffs.filter(F.col("missed_rows") > 0)

    def _is_loaded(self) -> Column:
        return is_on_days("received_at", map(date.fromisoformat, self._counts.labels()))

    def load(self, posts: DataFrame, before: date | None = None) -> Self:
        """Commit each arrival date in `posts` that has not been loaded yet, oldest first.

        Each date is loaded once, so it must be complete; use `before` to exclude incomplete dates.
        Rows that land after their date was loaded are not counted, but trigger a warning. All
        pending dates are counted in a single pass.
        """
        for day, missed_rows in sorted(self.missed(posts).collect()):
            log.warning(
                "%d rows landed for %s after it was loaded, and are not counted",
                missed_rows,
                day,
            )
        pending = posts.filter(~self._is_loaded())
        if before is not None:
            pending = pending.filter(F.col("received_at") < start_of_day(before))
        load_date = utc_date("received_at")
        row_counts = pending.groupBy(load_date.alias("load")).agg(
            F.count("*").alias("loaded_rows")
        )
        self._loads.append_each(row_counts, F.col("load").cast("string"))
        self._undated.append_each(
            pending.filter(F.col("ts").isNull()), load_date.cast("string")
        )
        occurrences = tokens(
            filter_dated_posts(pending),
            load_date.alias("last_load"),
            utc_date("ts").alias("day"),
        )
        increments = count_by(occurrences, "last_load", "day", "kind", "token")
        self._counts.append_each(increments, F.col("last_load").cast("string"))
        return self


def merge_saved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved all-time totals merged with the counts from the envelope topics."""
    totals = MergedTotals(spark, new_run_folder(spark, "merged_totals"))
    totals.seed(read_table(spark, data_dir, "saved_totals"))
    return totals.merge(read_table(spark, data_dir, "envelope_records")).read()


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the archive and return the latest row for each post."""
    archive = CurrentPosts(spark, new_run_folder(spark, "current_posts"))
    archive.seed(read_table(spark, data_dir, "posts"))
    archive.merge(read_table(spark, data_dir, "feed_messages"))
    return archive.read().select("post_id", "received_at", "lang", "text", "outcome")


def retract_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's delete notices to the archive and return the token counts that change."""
    return apply_delete_notices(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "feed_messages"),
        new_run_folder(spark, "retracted_archive"),
    )


def refresh_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive by arrival date and return daily token counts, including late posts."""
    counts = DailyCounts(spark, new_run_folder(spark, "daily_counts"))
    return counts.load(read_table(spark, data_dir, "posts")).read()
