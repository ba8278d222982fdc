"""Parity sketches of shingle sets, whose Hamming distance lower-bounds the symmetric difference.

Each shingle's hash selects and flips one bit of a very long sketch. Shared shingles flip the same
bits in both sketches, so the Hamming distance is at most the size of the symmetric difference. The
*slack* is the largest symmetric difference that the similarity threshold allows. By the pigeonhole
principle, similar sets' sketches differ in at most that many blocks and match in all the others.

The full sketch is never materialized. A block is identified by the XOR of its set bit positions.
To compute distances, the sketch is XOR-folded to a few bits per shingle, which preserves the bound.
Both depend on the size band: band `b` covers pairs whose larger set has at most `2**b` shingles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tagtide.llm.batches import apply_in_slices

# Odd 64-bit multiplier used in Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DIGEST_BITS = 56
_FOLDED_BITS = range(2**6, 2**14 + 1)


def get_size_band(key: Column) -> Column:
    """Extract the size band from a block key."""
    return F.shiftright(key, _DIGEST_BITS)


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the differing bits between two folded sketches from the same band."""
    bit_counts = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(bit_counts, F.lit(0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class ParitySketcher:
    """Builds sketches to find texts with a shingle Jaccard similarity of at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer
        than `shingle_words` words produces a single shingle, or none if it has no words.
        """
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        n_shingles = max(1, len(words) - self.shingle_words + 1)
        shingles = hashes[:n_shingles].copy()
        for offset in range(1, min(self.shingle_words, len(words))):
            shingles *= _MULTIPLIER
            shingles += hashes[offset : offset + n_shingles]
        shingles.sort()
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def slacks(self, size: int) -> dict[int, int]:
        """Return the slack for each band in which a set of `size` shingles may have a match."""
        max_size = size * 100 // self.min_percent
        bands = (
            range((size - 1).bit_length(), (max_size - 1).bit_length() + 1)
            if size
            else ()
        )
        return {band: self._slack(size + min(max_size, 2**band)) for band in bands}

    def _slack(self, total_size: int) -> int:
        return total_size * (100 - self.min_percent) // (100 + self.min_percent)

    def within_slack(self, difference: Column, total_size: Column) -> Column:
        """Return whether two sets differing by `difference` shingles meet the Jaccard threshold."""
        return difference.cast("long") * (100 + self.min_percent) <= total_size * (
            100 - self.min_percent
        )

    def block_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Split a sketch into blocks and derive each block's key from its band, index and bits.

        Uses 1.5 times as many blocks as the pigeonhole principle requires, so a join can skip
        blocks that are empty or contain only boilerplate.
        """
        n_blocks = 3 * self._slack(2 * 2**band) // 2 + 1
        indices = np.arange(n_blocks + 1, dtype=np.uint64)
        bounds = ((shingles >> 32) * n_blocks >> 32).searchsorted(indices)
        prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
        digests = (
            prefix_xor[bounds[1:]] ^ prefix_xor[bounds[:-1]] ^ indices[1:] * _MULTIPLIER
        )
        return (digests & 2**_DIGEST_BITS - 1 | band << _DIGEST_BITS).view(np.int64)

    def folded(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """XOR-fold a sketch to four bits per shingle allowed in the band, as 64-bit words."""
        n_bits = min(max(4 * 2**band, _FOLDED_BITS[0]), _FOLDED_BITS[-1])
        flip_counts = np.bincount(
            (shingles % n_bits).astype(np.int64), minlength=n_bits
        )
        return np.packbits(flip_counts % 2 == 1).view(np.int64)

    def profile(self, text: Column) -> Column:
        """Return a struct of a text's `n_shingles`, shingle set `digest` and `slacks`."""

        def compute_profile(shingles: np.ndarray) -> tuple:
            slacks = list(self.slacks(len(shingles)).items())
            return len(shingles), xxh3_128_digest(shingles), slacks

        return_type = "n_shingles bigint, digest binary, slacks array<struct<band: bigint, slack: int>>"
        return self._per_set(compute_profile, text, return_type)

    def keys(self, text: Column) -> Column:
        """Return a text's block keys across all of its bands."""

        def compute_keys(shingles: np.ndarray) -> np.ndarray | None:
            keys = [
                self.block_keys(shingles, band) for band in self.slacks(len(shingles))
            ]
            return np.concatenate(keys) if keys else None

        return self._per_set(compute_keys, text, "array<bigint>")

    def sketches(self, text: Column) -> Column:
        """Return a struct of `shingles` and `bands` (per-band size, slack, keys and sketch)."""

        def compute_sketches(shingles: np.ndarray) -> tuple:
            size = len(shingles)
            return shingles.view(np.int64), [
                (
                    band,
                    size,
                    slack,
                    self.block_keys(shingles, band),
                    self.folded(shingles, band),
                )
                for band, slack in self.slacks(size).items()
            ]

        band_schema = "band: bigint, size: bigint, slack: int, keys: array<bigint>, sketch: array<bigint>"
        return self._per_set(
            compute_sketches,
            text,
            f"shingles array<bigint>, bands array<struct<{band_schema}>>",
        )

    def _per_set(
        self, func: Callable[[np.ndarray], Any], text: Column, return_type: str
    ) -> Column:
        arrow_type = to_arrow_type(DataType.fromDDL(return_type))

        def process_batch(texts: pa.Array) -> pa.Array:
            shingle_sets = (self.shingles(value or b"") for value in texts.to_pylist())
            return pa.array([func(shingles) for shingles in shingle_sets], arrow_type)

        return apply_in_slices(process_batch, text.cast("binary"), return_type)
