"""Split a corpus into contiguous shards, minimizing the size of the largest shard.

Rows with the same group key stay together, and groups are ordered by key hash. Spark computes the
cumulative sizes and stores the resulting boundaries in pages. The capacity search reads only the
few pages that may contain a split point. No Python runs on the executors.
"""

import json
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import islice, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.ordered import number_rows
from tagtide.workspace import scratch_tables, write_scratch_table

_PAGES_PER_BLOCK = 4096
_POSITIONS_PER_FETCH = 512
_MAX_CACHED_PAGES = 16_384


class GroupRange(NamedTuple):
    """The range of corpus positions occupied by the rows with a given key `hash`."""

    start: int
    end: int
    hash: int


class GroupBoundaries:
    """An index of the boundaries between groups, backed by a bounded page cache."""

    def __init__(self, pages: DataFrame):
        self._pages = pages
        self._fetched: dict[int, tuple[array, array]] = {}
        self._starts: list[int] = []
        total_size, max_group_size = pages.select(
            F.max("end"), F.max("largest")
        ).first()
        self.total: int = total_size or 0
        self.largest: int = max_group_size or 0

    def group_at(self, position: int, prefetch: Iterable[int] = ()) -> GroupRange:
        """Return the group containing `position`, which must be less than `total`.

        On a cache miss, also fetch the pages around the first positions in `prefetch`.
        """
        if not self._known(position):
            self._fetch(sorted([position, *islice(prefetch, _POSITIONS_PER_FETCH)]))
        return self._known(position)

    def _known(self, position: int) -> GroupRange | None:
        if page := bisect_right(self._starts, position):
            start = self._starts[page - 1]
            bounds, hashes = self._fetched[start]
            if (index := bisect_right(bounds, position - start)) < len(bounds):
                return GroupRange(
                    start + bounds[index - 1], start + bounds[index], hashes[index - 1]
                )
        return None

    def _fetch(self, positions: list[int]) -> None:
        if len(self._fetched) > _MAX_CACHED_PAGES:
            self._fetched.clear()
        start, end = F.col("start"), F.col("end")
        margin = F.ceil((end - start) / 4)
        is_near = _bisect_right(positions, end + margin) > _bisect_right(
            positions, start - margin
        )
        pages_in_range = self._pages.filter(
            (end > positions[0]) & (start <= positions[-1])
        )
        for page in pages_in_range.filter(is_near).collect():
            self._fetched[page.start] = array("q", [0, *page.ends]), array(
                "q", page.hashes
            )
        self._starts = sorted(self._fetched)


def find_greedy_splits(
    boundaries: GroupBoundaries, capacity: int, num_shards: int
) -> list[int] | None:
    """Fill each shard up to `capacity`; return the split points, or None if the data cannot fit."""
    splits = [0]
    while (limit := splits[-1] + capacity) < boundaries.total:
        if limit + (num_shards - len(splits)) * capacity < boundaries.total:
            return None
        avg_size = limit // len(splits)
        splits.append(
            boundaries.group_at(limit, range(limit, boundaries.total, avg_size)).start
        )
    return splits[1:]


def find_min_capacity(boundaries: GroupBoundaries, num_shards: int) -> int:
    """Binary-search for the smallest capacity at which greedy splitting succeeds.

    The answer is close to the lower bound, so the search interval grows exponentially from there
    and nearly all probes read the same pages.
    """
    low = high = max(-(-boundaries.total // num_shards), boundaries.largest)
    step = 1
    while find_greedy_splits(boundaries, high, num_shards) is None:
        low, high, step = high + 1, high + step, 2 * step
    while low < high:
        mid = (low + high) // 2
        if find_greedy_splits(boundaries, mid, num_shards) is None:
            low = mid + 1
        else:
            high = mid
    return high


def find_minimax_splits(boundaries: GroupBoundaries, num_shards: int) -> list[int]:
    """Split at the minimum capacity, then halve the largest shards while unused shards remain."""
    splits = find_greedy_splits(
        boundaries, find_min_capacity(boundaries, num_shards), num_shards
    )
    spans = pairwise([0, *splits, boundaries.total])
    heap = sorted((start - end, start, end) for start, end in spans if start < end)
    while heap and len(splits) + 1 < num_shards:
        _, start, end = heappop(heap)
        mid_group = boundaries.group_at(
            (start + end) // 2, ((a + b) // 2 for _, a, b in heap)
        )
        if candidates := [
            pos for pos in (mid_group.start, mid_group.end) if start < pos < end
        ]:
            _, split = min((abs(2 * pos - start - end), pos) for pos in candidates)
            insort(splits, split)
            heappush(heap, (start - split, start, split))
            heappush(heap, (split - end, split, end))
    return splits


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    order: Column,
    page_groups: int = 256,
) -> DataFrame:
    """Add each row's `shard` and its consecutive `slot` within that shard, both 0-based.

    Rows with equal `group` values get adjacent slots in one shard, sorted by `order`. Null is
    treated as a regular value, and ties are broken arbitrarily. A `size` that is null or below 1
    counts as 1. Duplicate rows each get a slot. Shards are empty only if there are fewer groups
    than shards. Existing `shard` and `slot` columns are replaced.

    Large groups are aggregated map-side and numbered across multiple tasks.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    data_cols = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    keyed = write_scratch_table(
        rows.select(
            F.xxhash64(group).alias("hash"),
            order.alias("order"),
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.monotonically_increasing_id().alias("tie"),
            F.struct(*[rows[f"`{name}`"] for name in data_cols]).alias("row"),
        )
    )
    with scratch_tables(rows.sparkSession) as materialize:
        boundaries = GroupBoundaries(
            materialize(_add_page_offsets(materialize(_pages(keyed, page_groups))))
        )
        splits = find_minimax_splits(boundaries, num_shards)
        split_hashes = [
            boundaries.group_at(split, islice(splits, index, None)).hash
            for index, split in enumerate(splits)
        ]

    sharded = keyed.withColumn(
        "shard", _bisect_right(split_hashes, F.col("hash"))
    ).drop("size")
    numbered = number_rows(sharded, ["shard"], ["hash", "order", "tie"])
    return numbered.select("row.*", "shard", (F.col("row_no") - 1).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with files and rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _bisect_right(sorted_values: list[int], value: Column) -> Column:
    """Count the entries of ascending `sorted_values` that are at most `value`, by binary search."""
    # Serialize to JSON so that a long list is sent to the JVM in a single call.
    lookup = F.from_json(F.lit(json.dumps(sorted_values)), "array<bigint>")
    steps = F.lit(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(F.get(lookup, next_index - 1) <= value, next_index).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


def _pages(keyed: DataFrame, page_groups: int) -> DataFrame:
    """Bucket the groups by hash prefix into pages of roughly equal length."""
    prefix_bits = max(1, (keyed.count() // page_groups).bit_length())
    groups = keyed.groupBy("hash").agg(F.sum("size").alias("size"))
    paged = groups.withColumn("page", F.shiftright("hash", 64 - prefix_bits))
    offsets = paged.withColumn(
        "end", F.sum("size").over(Window.partitionBy("page").orderBy("hash"))
    )
    return offsets.groupBy("page").agg(
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.sort_array(F.collect_list("hash")).alias("hashes"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )


def _add_page_offsets(pages: DataFrame) -> DataFrame:
    """Add each page's `start` and `end` offsets using prefix sums within and across page blocks."""
    pages = pages.withColumn("chapter", F.floor(F.col("page") / _PAGES_PER_BLOCK))
    blocks = pages.groupBy("chapter").agg(F.sum("size").alias("size"))
    block_offset = F.sum("size").over(Window.orderBy("chapter")) - F.col("size")
    end = F.col("before") + F.sum("size").over(
        Window.partitionBy("chapter").orderBy("page")
    )
    return pages.join(
        blocks.select("chapter", block_offset.alias("before")), "chapter"
    ).select(
        (end - F.col("size")).alias("start"),
        end.alias("end"),
        "largest",
        "hashes",
        "ends",
    )
