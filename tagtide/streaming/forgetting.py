"""Streaming token counts using exponential decay, idle expiration or frequent-items sketches."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import DAY, floor_time, to_micros
from tagtide.functions.tokens import TOKENS, classify_token
from tagtide.operators.occurrences import (
    ENVELOPE_TOPICS,
    filter_dated_posts,
    envelope_tokens,
)
from tagtide.operators.ranking import LEADERBOARD_SIZE, top_k
from tagtide.operators.runs import (
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from tagtide.sources.catalog import stream_table
from tagtide.sources.tables import KeyedTable, Table
from tagtide.streaming.job import StreamJob
from tagtide.workspace import cached, new_run_folder

# Sentinel for rows that track a job's latest timestamp alongside its totals. Real tokens are
# never empty.
_HEARTBEAT_TOKEN = ""


def _occurrences_with_heartbeats(posts: DataFrame, time_col: str) -> DataFrame:
    """Explode tokens with `time_col`. Posts without tokens emit a heartbeat to advance time."""
    occurrences = posts.select(
        time_col, F.explode_outer(TOKENS.find("text")).alias("token")
    )
    return occurrences.fillna({"token": _HEARTBEAT_TOKEN})


class DecayedLeaderboards(StreamJob):
    """Writes leaderboards to `boards`, halving each occurrence's weight every `half_life`.

    Weights are summed relative to a landmark, the start of a fixed-length era, and rescaled to the
    latest post only for ranking (Cormode et al., "Forward Decay"). The state is therefore an
    order-independent sum that needs no refreshing. Eras keep the sums within floating-point range.

    Decay preserves the order of idle tokens, so a batch ranks only its own tokens and the previous
    top `2 * k`. All totals are ranked only when the rounded scores at ranks `k` and `2 * k` tie.
    """

    output_mode = "update"
    fixed_options = ("half_life", "k")
    _SUMS = "token string, era bigint, weight double, frequency bigint, latest bigint"
    _HALF_LIVES_PER_ERA = 512
    _TIE_DECIMALS = 6

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        half_life: timedelta = timedelta(hours=6),
        k: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, folder)
        self.half_life = half_life
        self.k = k
        self.totals = KeyedTable(
            spark, f"{folder}/totals", self._SUMS, ["token", "era"]
        )
        self._leaders = Table(spark, f"{folder}/leaders", self._SUMS)
        self.boards = Table(
            spark,
            f"{folder}/boards",
            "kind string, rank bigint, token string, score double, frequency bigint",
        )

    def plan(self, source: DataFrame) -> DataFrame:
        era = F.unix_micros(floor_time("ts", self._HALF_LIVES_PER_ERA * self.half_life))
        weight = F.pow(
            2.0, (F.unix_micros("ts") - F.col("era")) / to_micros(self.half_life)
        )
        events = _occurrences_with_heartbeats(
            filter_dated_posts(source), "ts"
        ).withColumn("era", era)
        return events.groupBy("token", "era").agg(
            F.sum(weight).alias("weight"),
            F.count("*").alias("frequency"),
            F.max(F.unix_micros("ts")).alias("latest"),
        )

    def write_batch(self, rows: DataFrame, label: str) -> None:
        self.totals.upsert(rows, label)
        combined = rows.unionByName(self._leaders.read())
        era_timestamps = combined.groupBy("era").agg(F.max("latest").alias("latest"))
        latest_by_era = dict(era_timestamps.collect())
        max_ts = max(latest_by_era.values(), default=0)
        if len(latest_by_era) > 1:
            combined = combined.unionByName(
                self.totals.read().join(rows, "token", "left_semi")
            )
        # Sums increase monotonically, so the maximum is the current value.
        max_exprs = [F.max(name).alias(name) for name in ("weight", "frequency")]
        sums = combined.groupBy("token", "era").agg(*max_exprs)
        with cached(
            top_k(self._scores(sums, max_ts), ["kind"], 2 * self.k, ["score"])
        ) as leaders:
            rounded = F.round("score", self._TIE_DECIMALS)
            cutoffs = leaders.filter(F.col("rank").isin(self.k, 2 * self.k)).select(
                "kind", rounded
            )
            is_tied = len(set(cutoff_rows := cutoffs.collect())) < len(cutoff_rows)
            candidates = (
                self._scores(self.totals.read(), max_ts) if is_tied else leaders
            )
            self.boards.replace(
                top_k(candidates, ["kind"], self.k, [rounded, "token"]), label
            )
            leader_state = sums.join(leaders, "token", "left_semi").unionByName(
                era_timestamps.withColumn("token", F.lit(_HEARTBEAT_TOKEN)),
                allowMissingColumns=True,
            )
            self._leaders.replace(leader_state, label)

    def _scores(self, sums: DataFrame, as_of: int) -> DataFrame:
        decayed = F.col("weight") * F.pow(
            0.5, (as_of - F.col("era")) / to_micros(self.half_life)
        )
        by_token = sums.filter(F.col("token") != _HEARTBEAT_TOKEN).groupBy("token")
        scores = by_token.agg(
            F.sum(decayed).alias("score"), F.sum("frequency").alias("frequency")
        )
        return scores.withColumn("kind", classify_token("token"))

    def result(self) -> DataFrame:
        """Return the leaderboards from the latest batch."""
        return self.boards.read()


class ExpiringTotals(StreamJob):
    """Maintains totals only for tokens seen within `idle` of the latest `received_at`.

    A token's count restarts from zero after a longer gap. Each batch writes only its own tokens
    and those that expire. Late data cannot be merged into evicted sessions, so the job fails if a
    batch contains a post older than the latest one already processed. Order within a batch does
    not matter.
    """

    fixed_options = ("idle",)

    def __init__(self, spark: SparkSession, folder: str, idle: timedelta = DAY):
        super().__init__(spark, folder)
        self.idle = idle
        # Including `last_seen` in the key allows predicate pushdown for the expiration filter.
        self.runs = KeyedTable(
            spark, f"{folder}/runs", SESSION_SCHEMA, ["token", "last_seen"]
        )

    def plan(self, source: DataFrame) -> DataFrame:
        return _occurrences_with_heartbeats(source, "received_at")

    def write_batch(self, rows: DataFrame, label: str) -> None:
        if self.runs.has(label):
            return
        stored = self.runs.read()
        is_heartbeat = F.col("token") == _HEARTBEAT_TOKEN
        start = F.unix_micros(F.min("first_seen"))
        end = F.unix_micros(F.max("last_seen"))
        with cached(build_partial_sessions(rows, "received_at", self.idle)) as incoming:
            min_ts, max_ts = incoming.select(start, end).first()
            if max_ts is None:
                return
            (watermark,) = stored.filter(is_heartbeat).select(end).first()
            if watermark is not None and min_ts < watermark:
                raise ValueError(
                    f"A batch goes {timedelta(microseconds=watermark - min_ts)} back before the posts "
                    f"counted in {self.folder}. Start again in a new folder to include it."
                )
            expired = F.col("last_seen") < F.timestamp_micros(
                F.lit(max_ts - to_micros(self.idle))
            )
            updates = incoming.filter(~is_heartbeat)
            matched = stored.join(updates, "token", "left_semi")
            heartbeat = incoming.select(
                F.lit(_HEARTBEAT_TOKEN), F.lit(None), F.max("last_seen"), F.lit(0)
            )
            sessions = (
                merge_sessions(matched.unionByName(updates), self.idle)
                .filter(~expired)
                .union(heartbeat)
            )
            stale_keys = matched.union(stored.filter(expired | is_heartbeat)).select(
                self.runs.keys
            )
            self.runs.upsert(
                sessions,
                label,
                delete=stale_keys.subtract(sessions.select(self.runs.keys)),
            )

    def result(self) -> DataFrame:
        """Return each active token with the start, end and `frequency` of its current session."""
        counted_since = F.col("first_seen").alias("counted_since")
        kind = classify_token("token").alias("kind")
        sessions = self.runs.read().filter(F.col("token") != _HEARTBEAT_TOKEN)
        return sessions.select(kind, "token", counted_since, "last_seen", "frequency")


class HeavyHitters(StreamJob):
    """Maintains the `leaders` table of tokens with at least `share` of their kind's occurrences.

    The state is one frequent-items sketch and one counter per kind. Estimation error is at most
    `share / 4` of the kind's total, so no token below `share / 2` is reported.
    """

    output_mode = "complete"
    fixed_options = ("share", "routes")

    # A sketch that tracks n items has a maximum error of `_SKETCH_ERROR * total / n`.
    _SKETCH_ERROR = 3.5

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        share: float = 0.002,
        routes: Mapping[str, str] = ENVELOPE_TOPICS,
    ):
        super().__init__(spark, folder)
        self.routes = dict(routes)
        self.share = share
        self.leaders = Table(
            spark,
            f"{folder}/leaders",
            "kind string, token string, estimate bigint, total bigint",
        )

    def plan(self, source: DataFrame) -> DataFrame:
        max_reported = int(2 / self.share)
        max_tracked = int(4 * self._SKETCH_ERROR / self.share)
        sketch = F.call_function(
            "approx_top_k", "token", F.lit(max_reported), F.lit(max_tracked)
        )
        by_kind = envelope_tokens(source, topics=self.routes).groupBy("kind")
        return by_kind.agg(sketch.alias("leaders"), F.count("*").alias("total"))

    def write_batch(self, rows: DataFrame, label: str) -> None:
        candidates = rows.select(
            "kind", F.inline("leaders").alias("token", "estimate"), "total"
        )
        is_heavy_hitter = F.col("estimate") >= 0.75 * self.share * F.col("total")
        self.leaders.replace(candidates.filter(is_heavy_hitter), label)

    def result(self) -> DataFrame:
        """Return each heavy hitter with its `estimate` and its kind's exact `total`."""
        return self.leaders.read()


def stream_decayed_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return the top 10 per kind, decayed with a six-hour half-life."""
    job = DecayedLeaderboards(spark, new_run_folder(spark, "decayed_leaderboards"))
    return job.catch_up(stream_table(spark, data_dir, "posts")).result()


def stream_expiring_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return token totals, expiring tokens idle for more than a day."""
    job = ExpiringTotals(spark, new_run_folder(spark, "expiring_totals"))
    return job.catch_up(
        stream_table(spark, data_dir, "posts", whole_backlog=True)
    ).result()


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time heavy hitters in the envelope topics, using fixed-size state."""
    job = HeavyHitters(spark, new_run_folder(spark, "heavy_hitters"))
    return job.catch_up(stream_table(spark, data_dir, "envelope_records")).result()
