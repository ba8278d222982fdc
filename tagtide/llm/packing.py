"""Pack tokenized documents into fixed-length training sequences.

`chunk_documents` splits documents into chunks that fit in a sequence, `pack_chunks` assigns each
chunk a sequence and offset, and `assemble_sequences` concatenates each sequence's token IDs.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.llm.byte_bpe import ID_BYTES, pack_ids

SEQUENCE_LENGTH = 2048

_FALLBACK_COST = 2.0**60


class SumOfSquaresPacker:
    """A bin packer that minimizes the sum of squared open bin counts per gap (remaining capacity).

    This keeps a few bins available for every item size while using few bins overall (Csirik et al.,
    "On the Sum-of-Squares Algorithm for Bin Packing"). Ties go to the fullest bin. Items arrive in
    descending size order, so there is no need to reserve space for larger ones: a new bin is opened
    only if no open bin has room.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bin_count = 0
        self._bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Cost deltas for adding or removing a bin at each gap size. Full bins are excluded.
        self._on_gain = np.append(0.0, np.ones(capacity))
        self._on_loss = np.append(np.full(capacity, np.inf), _FALLBACK_COST)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        if not 0 < size <= self.capacity:
            raise ValueError(f"A piece of {size} tokens does not fit {self.capacity}.")
        gap = size + int((self._on_loss[size:] + self._on_gain[:-size]).argmin())
        if gap == self.capacity:
            bin_id = self.bin_count
            self.bin_count += 1
        else:
            bin_id = self._bins_by_gap[gap].pop()
            self._recount(gap)
        if gap > size:
            self._bins_by_gap[gap - size].append(bin_id)
            self._recount(gap - size)
        return bin_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._bins_by_gap[gap])
        self._on_gain[gap] = 2 * count + 1
        self._on_loss[gap] = 1 - 2 * count if count else np.inf


def chunk_documents(
    docs: DataFrame,
    token_ids: Column,
    seq_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Append `eos_id` to each row's packed `token_ids` and split into `seq_length`-token chunks.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids`. Only a document's last chunk can be shorter. Null or empty `token_ids`
    produce one chunk containing only `eos_id`. Every row is treated as a document, including
    duplicates and rows with a null `doc_id`.
    """
    ids_with_eos = F.concat(
        F.coalesce(token_ids, F.lit(b"")), F.lit(pack_ids([eos_id]))
    )
    chunk_bytes = seq_length * ID_BYTES
    starts = F.sequence(F.lit(1), F.octet_length("ids"), F.lit(chunk_bytes))
    chunks = F.transform(
        starts, lambda start: F.substring("ids", start, F.lit(chunk_bytes))
    )
    return (
        docs.select("doc_id", ids_with_eos.alias("ids"))
        .select("doc_id", F.posexplode(chunks).alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * seq_length).alias("start"),
            (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    n_docs: int,
    seq_length: int = SEQUENCE_LENGTH,
    pool_documents: int = 32_768,
) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset`, replacing any existing columns of those names.

    `n_docs` is the approximate document count. Chunks are hash-partitioned into pools that are
    packed independently, longest chunk first, with ties broken by `doc_id` and `piece`. Each task
    streams its pools and tracks only their open sequences in memory. The result is independent of
    the input partitioning, so task retries produce the same assignments.
    """
    chunks = chunks.drop("sequence_id", "offset")
    n_pools = max(1, ceil(n_docs / pool_documents))
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool_id, packer = None, None
        for batch in batches:
            rows, sequence_ids, offsets = batch["row"], [], []
            sizes = rows.field("length").to_pylist()
            for pool_id, size in zip(batch["pool"].to_pylist(), sizes, strict=True):
                if pool_id != current_pool_id:
                    current_pool_id = pool_id
                    packer = SumOfSquaresPacker(seq_length)
                bin_id, offset = packer.place(size)
                sequence_ids.append(bin_id * n_pools + pool_id)
                offsets.append(offset)
            assignments = [
                pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
            ]
            yield pa.record_batch([*rows.flatten(), *assignments], schema.names)

    pool_col = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_pools)).alias("pool")
    return (
        chunks.select(pool_col, F.struct("*").alias("row"))
        .repartition("pool")
        .sortWithinPartitions("pool", F.desc("row.length"), "row.doc_id", "row.piece")
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its packed `ids` and document `segments`.

    Each segment has the `offset`, `length` and `doc_id` needed to build an attention mask.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias(
                "segments"
            ),
        )
    )
