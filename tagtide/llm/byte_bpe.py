"""Byte-level BPE encoding and decoding using a table of merge ranks.

Token ids use the training file format: one byte string per text, containing little-endian
unsigned 32-bit integers. Use `id_array` to convert them to an array.
"""

import base64
import re
from itertools import compress, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tagtide.llm.batches import (
    EncodingCache,
    apply_in_slices,
    encode_distinct_pieces,
    cache_per_worker,
    sanitize_text,
)
from tagtide.operators.matrices import as_list_array

# The pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# With that pattern, a pre-token starts at every space not followed by whitespace. `_SEPARATOR`
# never occurs in valid UTF-8; the other bytes below are the possible leading bytes of whitespace.
_SEPARATOR = b"\xff"
_UNSAFE_SPLIT_PATTERN = re.compile(rb"\xff(?= [\s\xc2\xe1-\xe3\xff])")

ID_BYTES = 4


class RankQueue:
    """A bucket priority queue of candidate merge positions, with one bucket per rank.

    A hierarchical bitmap of 64-bit words tracks non-empty buckets. Each higher level marks the
    non-zero words below it, up to a single root word. Finding the lowest rank takes one
    find-first-set per level, regardless of queue size.
    """

    def __init__(self, rank_count: int):
        self._buckets: list[list[int]] = [[] for _ in range(rank_count)]
        self._unsorted: set[int] = set()
        self._levels = [[0] * (rank_count // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        bucket = self._buckets[rank]
        bucket.append(position)
        if rank not in self._unsorted:
            self._unsorted.add(rank)
            for words in self._levels:
                words[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6

    def lowest(self) -> tuple[int, list[int]] | None:
        """Return the lowest queued rank and its bucket, sorted to `pop` the leftmost position."""
        while self._levels[-1][0]:
            rank = 0
            for words in reversed(self._levels):
                rank = rank << 6 | (words[rank] & -words[rank]).bit_length() - 1
            if rank in self._unsorted:
                self._unsorted.remove(rank)
                self._buckets[rank].sort(reverse=True)
            if self._buckets[rank]:
                return rank, self._buckets[rank]
            for words in self._levels:
                rank >>= 6
                # The top-down search followed the lowest set bit of each word, so clear that bit.
                words[rank] &= words[rank] - 1
                if words[rank]:
                    break
        return None


class Codec:
    """A per-worker BPE encoder and decoder. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._ranks = ranks
        self._queue = RankQueue(len(self._tokens))
        self._split = regex.compile(pattern).findall
        self._cuts_at_spaces = pattern == SPLIT_PATTERN
        self._memo = EncodingCache(self.merge)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each match of the split pattern separately and concatenate the ids per text.

        With the default pattern, split into words first so the regex runs once per distinct word.
        """
        text_bytes = texts.cast(pa.binary()).to_pylist()
        if self._cuts_at_spaces:
            text_bytes = [
                _UNSAFE_SPLIT_PATTERN.sub(b"", text.replace(b" ", _SEPARATOR + b" "))
                for text in text_bytes
            ]
        words = pc.split_pattern(pa.array(text_bytes, pa.binary()), _SEPARATOR)
        return encode_distinct_pieces(words, self._encode_words)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        pre_tokens = pa.array(
            [self._split(word.decode()) for word in words], pa.list_(pa.string())
        )
        return encode_distinct_pieces(pre_tokens, self._memo.look_up)

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row's ids to bytes, or to null if the row is null or has an unknown id."""
        ids = unpack_ids(packed)
        flat_ids = ids.flatten().to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=flat_ids >= len(self._tokens))
        )
        tokens_by_row = pa.ListArray.from_arrays(
            ids.offsets, tokens, mask=ids.is_null()
        )
        return pc.binary_join(tokens_by_row, b"")

    def merge(self, pre_tokens: list[str]) -> list[bytes]:
        """Merge adjacent pairs in each pre-token, lowest rank first, until no ranked pair remains.

        Tokens form a doubly linked list over byte positions. All pre-tokens share one queue, since
        merges never cross their boundaries. Entries made stale by an earlier merge stay in their
        buckets and are skipped when popped, so runtime is nearly linear in the number of bytes.
        """
        pieces = [pre_token.encode() for pre_token in pre_tokens]
        text = b"".join(pieces)
        get_rank = self._ranks.get
        push = self._queue.push
        next_pos = list(range(1, len(text) + 1))
        prev_pos = list(range(-1, len(text)))
        pair_ranks: list[int | None] = [None] * len(text)
        is_token_start = bytearray([1]) * len(text)
        is_piece_start = bytearray([1]) + bytes(len(text))
        offsets = np.cumsum([0, *map(len, pieces)])
        for piece, (piece_start, end) in zip(
            pieces, pairwise(offsets.tolist()), strict=True
        ):
            is_piece_start[end] = 1
            if piece in self._ranks:
                next_pos[piece_start], is_token_start[piece_start + 1 : end] = (
                    end,
                    bytes(len(piece) - 1),
                )
                continue
            for start in range(piece_start, end - 1):
                pair_ranks[start] = rank = get_rank(text[start : start + 2])
                if rank is not None:
                    push(rank, start)

        while queue_head := self._queue.lowest():
            rank, bucket = queue_head
            has_lower_rank = False
            while bucket and not has_lower_rank:
                start = bucket.pop()
                if pair_ranks[start] != rank:
                    continue
                second_start = next_pos[start]
                next_pos[start] = end = next_pos[second_start]
                prev_pos[end], is_token_start[second_start] = start, 0
                pair_ranks[start] = pair_ranks[second_start] = None
                for left, right in ((prev_pos[start], start), (start, end)):
                    if not is_piece_start[right]:
                        pair_ranks[left] = new_rank = get_rank(
                            text[left : next_pos[right]]
                        )
                        if new_rank is not None:
                            push(new_rank, left)
                            has_lower_rank |= new_rank < rank

        token_starts = list(compress(range(len(text)), is_token_start))
        ids = [get_rank(text[start : next_pos[start]]) for start in token_starts]
        return pack_id_slices(ids, np.searchsorted(token_starts, offsets[1:]))


class ByteBpe:
    """Column functions that encode and decode using the vocabulary in a rank file.

    The file is read on the driver and broadcast. Each value is processed independently of other
    rows and columns, with no shuffle. Special tokens are not supported: their strings are encoded
    as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, rank_file: Path | str, pattern: str = SPLIT_PATTERN
    ):
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must not have capturing groups.")
        ranks = read_ranks(rank_file)
        self._codec = cache_per_worker(
            spark, lambda merge_ranks: Codec(merge_ranks, pattern), ranks
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed token ids. Null or empty text yields empty bytes."""
        get_codec = self._codec
        return apply_in_slices(
            lambda texts: get_codec().encode(texts), sanitize_text(text), "binary"
        )

    def decode(self, ids: Column) -> Column:
        """Decode packed token ids to bytes. Null, truncated or unknown ids yield null."""
        get_codec = self._codec
        return apply_in_slices(lambda packed: get_codec().decode(packed), ids, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded` bytes."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["ids", "decoded"]
            )

        return apply_in_slices(
            encode_and_decode, sanitize_text(text), "ids binary, decoded binary"
        )


def read_ranks(rank_file: Path | str) -> dict[bytes, int]:
    """Read one Base64 token and its rank per line. All 256 single-byte tokens must be present."""
    lines = [
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{rank_file} does not rank all 256 bytes.")
    return ranks


def pack_ids(ids: list[int]) -> bytes:
    """Serialize ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


def pack_id_slices(ids: list[int], end_offsets: np.ndarray) -> list[bytes]:
    """Pack ids into one byte string per slice, splitting at the exclusive `end_offsets`."""
    packed = pack_ids(ids)
    return [
        packed[start:end]
        for start, end in pairwise([0, *(end_offsets * ID_BYTES).tolist()])
    ]


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Deserialize each byte string to a list of ids, or null if it is null or truncated mid-id."""
    rows = packed.to_pylist()
    invalid_mask = [row is None or len(row) % ID_BYTES > 0 for row in rows]
    rows = [
        b"" if is_invalid else row
        for row, is_invalid in zip(rows, invalid_mask, strict=True)
    ]
    ids = np.frombuffer(b"".join(rows), "<u4").astype(np.int64)
    offsets = as_list_array(
        np.array([len(row) // ID_BYTES for row in rows]), ids
    ).offsets
    return pa.ListArray.from_arrays(
        offsets, ids, mask=pa.array(invalid_mask, pa.bool_())
    )


def id_array(ids: Column) -> Column:
    """Convert packed token ids to an `array<bigint>` column."""
    return apply_in_slices(unpack_ids, ids, "array<bigint>")
