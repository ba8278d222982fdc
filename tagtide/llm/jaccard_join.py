"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Group documents with identical shingle sets into classes, represented by the smallest `doc_id`.
2. Count the frequency of each parity sketch block. A document with more unique blocks than its
   slack (the maximum allowed set difference) cannot have a match. This prunes most of a corpus.
3. Join the remaining documents on their `slack + 1` rarest blocks (prefix filtering). No match is
   missed, because a similar pair's rarest shared block must appear in both prefixes.
4. Filter candidate pairs by sketch Hamming distance, then verify them against the shingle sets.

No sampling or capping is applied. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.parity_sketch import ParitySketcher, get_size_band, hamming_distance
from tagtide.operators.graph import connected_components
from tagtide.operators.joins import LookupTable, SaltedRows, lookup_join, tiled_join
from tagtide.workspace import scratch_tables, write_scratch_table


def near_duplicate_groups(
    docs: DataFrame, sketcher: ParitySketcher = ParitySketcher()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id`, `class_id` and `n_rows`.

    Two documents share an edge if their similarity is at or above the sketcher's threshold.
    `component_id` is the smallest ID in the connected component, and `class_id` is the smallest ID
    with an identical shingle set. Null or blank `text` has no shingles and never matches. Rows
    with a null ID are excluded. The `n_rows` rows that share an ID are treated as one document,
    using the longest text. Other columns are ignored.

    Large clusters of near duplicates need only a few comparisons per member. Each document is
    first compared with the leader (most representative document) of each of its blocks. After that,
    only documents that share a block but are still in different components need to be compared.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        join = _SketchJoin(docs, sketcher, materialize)
        leader = F.min_by("doc_id", F.struct("oddness", "doc_id")).alias("leader")
        with_leaders = SaltedRows(join.postings, ["key"]).join(
            join.postings.groupBy("key").agg(leader)
        )
        leader_pairs = materialize(
            with_leaders.filter("doc_id != leader").select("key", "doc_id", "leader")
        )
        edges = materialize(join.verified(join.close_to_leaders(leader_pairs)))
        components = connected_components(edges)

        labeled_postings = _with_component(
            leader_pairs.drop("leader"), "doc_id", components
        )
        cross_edges = materialize(
            join.verified(join.close_across_components(labeled_postings))
        )
        if not cross_edges.isEmpty():
            components = connected_components(edges.union(cross_edges))
        groups = _with_component(join.members, "class_id", components).selectExpr(
            "doc_id", "n_shingles", "component AS component_id", "class_id", "n_rows"
        )
        return write_scratch_table(groups)


def similar_pairs(
    docs: DataFrame, sketcher: ParitySketcher = ParitySketcher()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between similar classes and the `doc_id` to `class_id` mapping.

    Each edge has class IDs `src` < `dst` and their `similarity`. Input rows are handled as in
    `near_duplicate_groups`. Prefer that function if near-duplicate clusters can be very large.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        join = _SketchJoin(docs, sketcher, materialize)
        labeled_postings = join.postings.select(
            "key", "doc_id", F.col("doc_id").alias("component")
        )
        edges = write_scratch_table(
            join.verified(join.close_across_components(labeled_postings))
        )
        return edges, write_scratch_table(join.members.select("doc_id", "class_id"))


def drop_near_duplicates(
    docs: DataFrame, sketcher: ParitySketcher = ParitySketcher()
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    Documents with no words and rows with a null ID are always retained. Rows that share an ID are
    deduplicated by keeping the one with the longest text.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    groups = near_duplicate_groups(docs, sketcher)
    duplicate_ids = groups.filter(~is_canonical | (F.col("n_rows") > 1)).select(
        "doc_id"
    )
    rows = docs.select(
        "doc_id", _text_sort_key().alias("order"), F.struct("*").alias("row")
    )
    deduped = lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row")
    multi_row_ids = LookupTable(
        groups.filter(is_canonical & (F.col("n_rows") > 1)).select("doc_id")
    )
    if multi_row_ids.count:
        versions = multi_row_ids.join(rows, ["doc_id"], "left_semi").groupBy("doc_id")
        deduped = deduped.union(
            versions.agg(F.max_by("row", "order").alias("row")).select("row")
        )
    return deduped.select("row.*")


def _text_sort_key() -> Column:
    """Return the sort key for rows that share an ID: text length, then hash as a tiebreaker."""
    return F.struct(
        F.octet_length("text").alias("length"), F.xxhash64("text").alias("hash")
    )


def _with_component(rows: DataFrame, vertex: str, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("vertex", vertex), vertex, "left")
    return joined.withColumn("component", F.coalesce("component", vertex))


def _alias_pair_side(rows: DataFrame, side: str, *shared_cols: str) -> DataFrame:
    """Rename a document's columns for one side of a pair, e.g. `src` and `src_size`."""
    renames = {
        name: f"{side}_{name}" for name in rows.columns if name not in shared_cols
    }
    return rows.withColumnsRenamed(renames | {"doc_id": side})


class _SketchJoin:
    """The materialized intermediate tables of a similarity join.

    Adaptive query execution handles skewed keys in joins between these tables, except when one
    side is an aggregate of the other. Those joins are salted.
    """

    def __init__(
        self,
        docs: DataFrame,
        sketcher: ParitySketcher,
        materialize: Callable[[DataFrame], DataFrame],
    ):
        self._sketcher = sketcher
        self._store = materialize
        self._texts = docs.select("doc_id", "text").dropna(subset="doc_id")
        self.members = materialize(self._classes())
        block_counts = materialize(self._census())
        self._sets = materialize(self._suspects(block_counts.dropna()))
        bands = self._sets.select("doc_id", F.explode("bands").alias("in_band"))
        self._sketches = bands.select(
            "doc_id", "in_band.band", "in_band.size", "in_band.sketch"
        )
        shared_blocks = block_counts.filter("doc_id IS NULL").select(
            "key", F.col("count").alias("holders")
        )
        self.postings = materialize(self._rarest_blocks(bands, shared_blocks))

    def _classes(self) -> DataFrame:
        """Return each document's profile and `class_id`."""
        profile = self._sketcher.profile(F.col("text")).alias("profile")
        profiles = self._store(
            self._texts.select("doc_id", _text_sort_key().alias("order"), profile)
            .groupBy("doc_id")
            .agg(
                F.count("*").alias("n_rows"),
                F.max_by("profile", "order").alias("profile"),
            )
            .select("doc_id", "n_rows", "profile.*")
        )
        by_digest = profiles.filter("n_shingles > 0").groupBy("digest")
        classes = by_digest.agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("size")
        )
        joined = lookup_join(
            profiles, classes.filter("size > 1").drop("size"), ["digest"], "left"
        )
        return joined.withColumn("class_id", F.coalesce("class_id", "doc_id")).drop(
            "digest"
        )

    def _census(self) -> DataFrame:
        """Count shared and unique blocks in a single pass.

        Rows with a null `doc_id` hold the frequency of a shared block `key`. Other rows hold the
        number of blocks unique to that document, with `key` set to their size band.
        """
        keys = F.explode(self._sketcher.keys(F.col("text"))).alias("key")
        blocks = self._texts.select("doc_id", keys).groupBy("key")
        is_unique = F.col("count") == 1
        return (
            blocks.agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
            .groupBy(
                F.when(is_unique, F.col("doc_id")).alias("doc_id"),
                F.when(is_unique, get_size_band(F.col("key")))
                .otherwise(F.col("key"))
                .alias("key"),
            )
            .agg(F.sum("count").alias("count"))
        )

    def _suspects(self, unique_block_counts: DataFrame) -> DataFrame:
        """Return the shingles and sketches of the classes that may have a match."""
        representatives = self.members.filter("doc_id = class_id")
        # Rows that share an ID were counted together, so their count cannot be used for pruning.
        is_candidate = (F.coalesce("count", F.lit(0)) <= F.col("slack")) | (
            F.col("n_rows") > 1
        )
        candidates = (
            representatives.select("doc_id", "n_rows", F.inline("slacks"))
            .join(
                unique_block_counts.withColumnRenamed("key", "band"),
                ["doc_id", "band"],
                "left",
            )
            .filter(is_candidate)
        )
        texts = lookup_join(
            self._texts, candidates.select("doc_id"), ["doc_id"], "left_semi"
        )
        deduped = texts.groupBy("doc_id").agg(
            F.max_by("text", _text_sort_key()).alias("text")
        )
        sketches = deduped.select(
            "doc_id", self._sketcher.sketches(F.col("text")).alias("set")
        )
        return sketches.select("doc_id", "set.*")

    @staticmethod
    def _rarest_blocks(bands: DataFrame, shared_blocks: DataFrame) -> DataFrame:
        """Return the shared blocks among each candidate's `slack + 1` rarest blocks per band.

        `oddness` is an outlier score, lowest for the base text that the others are variants of.
        """
        blocks = bands.select(
            "doc_id",
            F.size("in_band.keys").alias("blocks"),
            "in_band.slack",
            F.explode("in_band.keys").alias("key"),
        ).join(shared_blocks, "key")
        window = Window.partitionBy("doc_id", "band").orderBy(F.desc("holders"), "key")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        outlier_score = F.struct(
            (F.col("blocks") - F.count("*").over(full_window)).alias("own_blocks"),
            (-F.min("holders").over(full_window)).alias("rarity"),
        )
        ranked = blocks.withColumn("band", get_size_band(F.col("key"))).withColumns(
            {"commonness": F.row_number().over(window), "oddness": outlier_score}
        )
        return ranked.filter("commonness >= blocks - slack").select(
            "key", "doc_id", "oddness"
        )

    def _close(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass the set size and Hamming distance filters."""
        sizes = F.col("src_size"), F.col("dst_size")
        distance = hamming_distance(F.col("src_sketch"), F.col("dst_sketch"))
        for lower_bound in (F.abs(sizes[0] - sizes[1]), distance):
            pairs = pairs.filter(
                self._sketcher.within_slack(lower_bound, sizes[0] + sizes[1])
            )
        return pairs.select("src", "dst").distinct()

    def close_to_leaders(self, leader_pairs: DataFrame) -> DataFrame:
        """Return candidate pairs between documents and their block leaders."""
        pairs = leader_pairs.select(
            "doc_id", "leader", get_size_band(F.col("key"))
        ).distinct()
        pairs = pairs.toDF("src", "dst", "band")
        for side in ("src", "dst"):
            pairs = pairs.join(
                _alias_pair_side(self._sketches, side, "band"), [side, "band"]
            )
        return self._close(pairs)

    def close_across_components(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs of documents that share a block but not a `component`.

        Each block's largest component appears on only one side of the join, so its members are
        never compared with each other. Skewed blocks are split into tiles for the join.
        """
        component_sizes = postings.groupBy("key", "component").count().groupBy("key")
        largest = F.max_by("component", F.struct("count", "component")).alias("main")
        mixed_blocks = (
            component_sizes.agg(largest, F.count("*").alias("parts"))
            .filter("parts > 1")
            .drop("parts")
        )
        rows = lookup_join(postings, mixed_blocks, ["key"]).withColumn(
            "band", get_size_band(F.col("key"))
        )
        rows = self._store(rows.join(self._sketches, ["doc_id", "band"]).drop("band"))
        src_rows = _alias_pair_side(
            rows.filter("component != main").drop("main"), "src", "key"
        )
        pairs = tiled_join(
            src_rows, _alias_pair_side(rows, "dst", "key", "main"), ["key"]
        )
        candidates = self._close(
            pairs.filter("dst_component = main OR src_component < dst_component")
        )
        ordered_ids = F.least("src", "dst").alias("src"), F.greatest(
            "src", "dst"
        ).alias("dst")
        return candidates.select(*ordered_ids).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that meet the Jaccard threshold and add their exact `similarity`."""
        for side in ("src", "dst"):
            pairs = pairs.join(
                _alias_pair_side(self._sets.select("doc_id", "shingles"), side), side
            )
        total_size = F.size("src_shingles").cast("long") + F.size("dst_shingles")
        overlap = F.size(F.array_intersect("src_shingles", "dst_shingles"))
        pair_stats = pairs.select(
            "src", "dst", total_size.alias("both"), overlap.alias("common")
        )
        total_size = F.col("both")
        overlap = F.col("common")
        matches = pair_stats.filter(
            self._sketcher.within_slack(total_size - 2 * overlap, total_size)
        )
        return matches.select(
            "src", "dst", (overlap / (total_size - overlap)).alias("similarity")
        )
