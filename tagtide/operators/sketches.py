"""A count-min sketch stored as rows, so it can be built, merged and queried with Spark jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch with `depth` by `width` counters (Cormode and Muthukrishnan, 2005).

    The sketch never underestimates. For N occurrences, it overestimates by more than `e * N` with
    probability below `(e * width) ** -depth`: 0.06% for `e = 0.0001` with the defaults.
    """

    depth: int = 4
    width: int = 2**16

    def _cells(self) -> Column:
        cells = [
            F.pmod(F.xxhash64(F.lit(row), "token"), F.lit(self.width))
            + row * self.width
            for row in range(self.depth)
        ]
        return F.explode(F.array(*cells)).alias("cell")

    def summarise(self, occurrences: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Build a sketch of `token` per group, as `cell` and `counter` rows with zeros omitted."""
        cells = occurrences.select(*group_cols, self._cells())
        return cells.groupBy(*group_cols, "cell").agg(F.count("*").alias("counter"))

    def estimate(self, summaries: DataFrame, query_tokens: DataFrame) -> DataFrame:
        """Merge `summaries` and return a frequency `estimate` per `token` in `query_tokens`."""
        merged_sketch = summaries.groupBy("cell").agg(F.sum("counter").alias("counter"))
        # Hashing distributes the probes evenly across cells, so this join has no hot key.
        probes = query_tokens.select("token", self._cells()).join(
            merged_sketch, "cell", "left"
        )
        return probes.groupBy("token").agg(
            F.min(F.coalesce("counter", F.lit(0))).alias("estimate")
        )
