"""Parquet output tables with atomic, idempotent writes.

Every write goes to a staging directory and is then renamed to `commit=<number>-<first>-<label>`.
A failed write leaves the table unchanged, and a write whose label is already committed is skipped,
which makes micro-batch retries safe. `first` is the oldest commit that the directory covers:
1 for an overwrite, its own number for a plain append.

A table has one writer at a time, which records its id in the `_writer` marker file. While the
marker holds that id, the writer uses cached commit metadata instead of listing directories. Like
Spark's streaming checkpoints, a table requires a file system with atomic renames.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.sources.folders import FileSystem

# Tiered compaction merges every 8 commits into one directory, every 8 of those into one, and so
# on. Both the directories opened per read and the rewrites per row grow logarithmically.
FAN_IN = 8


def _as_struct(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_row = F.lit(None).cast(_as_struct(schema)).alias("row")
    return spark.range(1).select(null_row).select("row.*").limit(0)


class Commit(NamedTuple):
    """A published commit directory of a table."""

    number: int
    first: int
    label: str

    @classmethod
    def parse(cls, name: str) -> Self:
        """Parse a commit from its directory name."""
        number, first, label = name.removeprefix("commit=").split("-", 2)
        return cls(int(number), int(first), label)

    @property
    def name(self) -> str:
        """The directory name. Names sort in commit order."""
        return f"commit={self.number:010d}-{self.first:010d}-{self.label}"


class Table:
    """A Parquet table that supports appends and full overwrites.

    Without `compact`, an append-only table is an ordinary Parquet directory. With `rebalance`,
    rows are shuffled by the `partition_by` columns so that each partition gets few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        compact: bool = False,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)
        self.partition_by = tuple(partition_by)
        self.compact = compact
        self.rebalance = rebalance
        self._columns = [_quote_identifier(name) for name in self.schema.names]
        self._files = FileSystem(spark, path)
        self._made_here: set[Commit] = set()
        self._signature: str | None = None
        self._labels: set[str] = set()
        self._last_number = 0

    def read(self) -> DataFrame:
        """Return the current snapshot of the table; later commits do not change the result."""
        return self._combine(self._live())

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or None if the table has no commits."""
        name = self._files.last_name(self.path, "commit=*")
        return Commit.parse(name) if name else None

    def read_last_commit(self) -> DataFrame:
        """Return only the rows of the latest commit."""
        latest = self.last_commit()
        return self._combine([latest] if latest else [])

    def read_commit(self, label: str) -> DataFrame:
        """Return only the rows of the live commit with this label."""
        return self._combine(
            [commit for commit in self._live() if commit.label == label]
        )

    def has(self, label: str) -> bool:
        """Return whether `label` has been committed. Claims write ownership of the table."""
        self._take_over()
        return label in self._labels

    def next_number(self) -> int:
        """Return the next commit number. Claims write ownership of the table."""
        self._take_over()
        return self._last_number + 1

    def append(self, rows: DataFrame, label: str | None = None) -> Self:
        """Append `rows`, unless `label` is already committed."""
        if label and self.has(label):
            return self
        self._add(self._stage(rows), label or uuid.uuid4().hex)
        return self

    def append_each(self, rows: DataFrame, label_col: Column) -> Self:
        """Append `rows` as one commit per `label_col` value, in order, with one Spark write."""
        staging_dir = self._stage(rows.withColumn("_label", label_col), "_label")
        for name in self._files.names(staging_dir, "_label=*"):
            if not self.has(label := name.removeprefix("_label=")):
                self._add(f"{staging_dir}/{name}", label)
        self._files.remove(staging_dir)
        return self

    def replace(self, rows: DataFrame, label: str | None = None) -> Self:
        """Overwrite the table with `rows`, unless `label` is already committed."""
        if label and self.has(label):
            return self
        staging_dir = self._stage(rows)
        self._publish(
            staging_dir, Commit(self.next_number(), 1, label or uuid.uuid4().hex)
        )
        return self

    def labels(self) -> list[str]:
        """List the labels of the live commits, oldest first."""
        return [commit.label for commit in self._live()]

    def live_folders(self) -> list[str]:
        """List the commit directories in the current snapshot. All others are superseded."""
        return [f"{self.path}/{commit.name}" for commit in self._live()]

    def _take_over(self) -> None:
        """Claim write ownership and reload commit metadata, unless already the table's writer."""
        marker_path = f"{self.path}/_writer"
        if (
            self._signature is None
            or self._files.read_note(marker_path) != self._signature
        ):
            commits = [
                Commit.parse(name) for name in self._files.names(self.path, "commit=*")
            ]
            self._labels = {commit.label for commit in commits}
            self._last_number = commits[-1].number if commits else 0
            self._signature = uuid.uuid4().hex
            self._files.write_note(marker_path, self._signature)

    def _live(self) -> list[Commit]:
        live_commits: list[Commit] = []
        commits = map(Commit.parse, self._files.names(self.path, "commit=*"))
        for commit in sorted(
            commits, key=lambda commit: (-commit.number, commit.first)
        ):
            if not live_commits or commit.number < live_commits[-1].first:
                live_commits.append(commit)
        return live_commits[::-1]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of `commits`, including the `commit` partition column."""
        schema = StructType(list(self.schema)).add("commit", "string")
        if not commits:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{commit.name}" for commit in commits]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits).select(*self._columns)

    def _stage(self, rows: DataFrame, *extra_partition_cols: str) -> str:
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        rows = rows.select(*self._columns, *extra_partition_cols)
        partition_cols = [*extra_partition_cols, *self.partition_by]
        if partition_cols and self.rebalance:
            # Unlike `repartition`, this splits a partition that is too large for one task.
            rows = rows.hint("rebalance", *partition_cols)
        rows.write.partitionBy(*partition_cols).parquet(staging_dir)
        return staging_dir

    def _add(self, staging_dir: str, label: str) -> None:
        number = self.next_number()
        self._publish(staging_dir, Commit(number, number, label))
        span = 1
        while self.compact and number % (span * FAN_IN) == 0:
            span *= FAN_IN
        if span > 1:
            to_compact = [
                commit for commit in self._live() if commit.number > number - span
            ]
            compacted_dir = self._stage(self._combine(to_compact))
            self._publish(compacted_dir, Commit(number, to_compact[0].first, label))

    def _publish(self, staging_dir: str, commit: Commit) -> None:
        # Retain superseded directories until the next overwrite or compaction, for in-flight
        # readers. Directories from earlier runs are never deleted.
        superseded = (
            self._made_here - set(self._live())
            if commit.first < commit.number
            else set()
        )
        # A rename that raises may still have succeeded, so clear the writer id to force a relist.
        writer_id, self._signature = self._signature, None
        self._files.move(staging_dir, f"{self.path}/{commit.name}")
        self._signature, self._last_number = writer_id, commit.number
        self._labels.add(commit.label)
        self._made_here = (self._made_here - superseded) | {commit}
        for old_commit in superseded:
            self._files.remove(f"{self.path}/{old_commit.name}")


class KeyedTable(Table):
    """A merge-on-read table with the latest row per key. Each write stores only changed keys."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, deleted boolean", compact=True)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return super().read().drop("deleted")

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        delete: DataFrame | Column | None = None,
    ) -> Self:
        """Upsert `rows` and delete the keys in `delete`. Keys must be unique across both inputs.

        If `delete` is a predicate, the keys of the matching `rows` are deleted in the same pass.
        """
        if isinstance(delete, Column):
            return self.append(
                rows.withColumn("deleted", delete.eqNullSafe(True)), label
            )
        changes = rows.withColumn("deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.keys, F.lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self.append(changes, label)

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        rows = self._scan(commits[:1])
        if delta_commits := commits[1:]:
            # The base commit holds most of the rows. It is only filtered by an anti join, which
            # avoids shuffling it as long as the deltas are small enough to broadcast.
            changes = self._scan(delta_commits)
            join_condition = [rows[key].eqNullSafe(changes[key]) for key in self.keys]
            unchanged = rows.join(changes, join_condition, "left_anti")
            if len(delta_commits) > 1:
                latest_row = F.max_by(F.struct("*"), "commit").alias("newest")
                changes = changes.groupBy(*self.keys).agg(latest_row).select("newest.*")
            rows = unchanged.unionByName(changes)
        if commits and commits[0].first == 1:
            # Tombstones are needed only while there are older commits to mask.
            rows = rows.filter(~F.col("deleted"))
        return rows.select(*self._columns)


class RollupTable(Table):
    """Partial aggregates per key, merged across commits on read by the functions in `folds`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        folds: Mapping[str, Callable[[str], Column]],
        partition_by: Sequence[str] = (),
        compact: bool = True,
    ):
        super().__init__(spark, path, schema, partition_by, compact)
        self.folds = dict(folds)

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        rows = self._scan(commits)
        if len(commits) > 1:
            keys = [name for name in self.schema.names if name not in self.folds]
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in self.folds.items()
            ]
            rows = rows.groupBy(*keys).agg(*agg_exprs)
        return rows.select(*self._columns)


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    return (
        Table(rows.sparkSession, path, rows.schema, partition_by).replace(rows).read()
    )


class QuarantineSplit(NamedTuple):
    """The accepted and quarantined rows of a table."""

    accepted: DataFrame
    quarantined: DataFrame


def save_with_quarantine(rows: DataFrame, path: str) -> QuarantineSplit:
    """Overwrite the table at `path`, quarantining rows whose `rejected` struct is not null.

    Both outputs are partitions of a single write, so the input is parsed once and never cached.
    """
    status = F.when(F.col("rejected").isNull(), "accepted").otherwise("quarantined")
    with_status = rows.withColumn("status", status)
    table = Table(
        rows.sparkSession, path, with_status.schema, ["status"], rebalance=False
    )
    stored = table.replace(with_status).read()
    is_accepted = F.col("status") == "accepted"
    return QuarantineSplit(
        accepted=stored.filter(is_accepted).drop("status", "rejected"),
        quarantined=stored.filter(~is_accepted).select("rejected.*"),
    )
