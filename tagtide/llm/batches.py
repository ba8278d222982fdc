"""Utilities for running Python text processing in Spark tasks, in size-bounded Arrow slices."""

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield string or binary slices of at most `limit` bytes; a larger value is yielded alone."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start, byte_offset = 0, 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, byte_offset + limit, "right"))
        )
        yield values[start:stop]
        start, byte_offset = stop, end_offsets[stop - 1]


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply `func` to slices of a column as an Arrow UDF. It must return one result per value.

    Spark buffers each Arrow batch several times off-heap, so if the session has no batch size
    configured, this sets one that fits within a slice.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused across tasks and may still hold memory from an earlier operator.
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return F.arrow_udf(process_batches, return_type)(values)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Broadcast `source` and return a getter that caches `factory(source)` on each worker."""
    broadcast_cache = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Any:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = factory(broadcast_cache.value["source"])
        return broadcast_cache.value["built"]

    return get_or_create


def encode_distinct_pieces(
    lists: pa.ListArray, encode: Callable[[list], list[bytes] | pa.Array]
) -> pa.Array:
    """Encode each distinct list element once, then concatenate the encodings for each list."""
    dict_array = lists.flatten().dictionary_encode()
    distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded = pa.array(encode(distinct), pa.binary())
    return pc.binary_join(
        pa.ListArray.from_arrays(lists.offsets, encoded.take(dict_array.indices)), b""
    )


class EncodingCache:
    """A cache of up to `max_entries` results from a batch encoder of short strings.

    When full, it evicts the newest entries first, because frequent words tend to appear early.
    """

    LONGEST_KEY = 64

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], max_entries: int = 1_000_000
    ):
        self._encode = encode
        self._max_entries = max_entries
        self.known: dict[str, bytes] = {}

    def look_up(self, keys: list[str]) -> list[bytes]:
        """Return the encoding of each key, computing all cache misses in a single call."""
        values = list(map(self.known.get, keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            miss_indices, self._encode([keys[i] for i in miss_indices]), strict=True
        ):
            values[index] = value
            if len(keys[index]) <= self.LONGEST_KEY:
                self.known[keys[index]] = value
        if len(self.known) > self._max_entries:
            for _ in range(len(self.known) - self._max_entries * 3 // 4):
                self.known.popitem()
        return values


@dataclass(frozen=True)
class Pieces:
    """Non-empty words or lines, dictionary-encoded so each distinct value is processed once.

    The piece at position `i` is `distinct[codes[i]]` and comes from the text at index `owners[i]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Pieces":
        """Build from an array containing one list of strings per text."""
        pieces = lists.flatten()
        non_empty = pc.greater(pc.binary_length(pieces), 0)
        dict_array = pieces.dictionary_encode()
        text_indices = pc.list_parent_indices(lists).filter(non_empty)
        return cls(
            dict_array.dictionary,
            dict_array.indices.filter(non_empty).to_numpy(),
            text_indices.to_numpy(),
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, dictionary code and count of each distinct piece per text."""
        return count_pairs(self.owners, self.codes)


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of 32-bit integers, with their counts."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
