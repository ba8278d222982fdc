"""Near-duplicate embedding detection using an inverted multi-index and cosine verification."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.crowds import CLUSTER_ASSIGNMENT_SCHEMA, Crowds
from tagtide.llm.multi_index import MultiIndex, rescale_vectors
from tagtide.llm.vectors import TILE_ROWS, finite_or_null, deduplicate_by_vec_id
from tagtide.operators.forests import union_edges
from tagtide.operators.graph import connected_components
from tagtide.operators.matrices import as_list_array, as_matrix, squared_norms
from tagtide.operators.tiles import collect_sample, compare_in_tiles
from tagtide.workspace import scratch_tables, write_scratch_table

_MAX_PAIRS_PER_BATCH = 2**20
_RECALL_ROWS = 1024
_SAMPLE_ROWS_PER_CODEWORD = 8


@dataclass(frozen=True)
class CellSearch:
    """Multi-probe similarity search over each vector's `probes` nearest cells."""

    index: MultiIndex
    probes: int
    min_cosine: float

    def linked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the `left` and `right` row pairs with similarity >= `min_cosine`."""
        norm_products = np.sqrt(np.outer(squared_norms(left), squared_norms(right)))
        return left @ right.T / norm_products >= self.min_cosine

    def read(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert a vector column to a rescaled matrix of doubles."""
        return rescale_vectors(as_matrix(vectors, self.index.width))

    def recall(self, vectors: DataFrame, sample: pa.Table) -> float | None:
        """Measure recall against a brute-force comparison of `sample` with all vectors.

        Returns None if the sample has no matches.
        """
        queries = self.read(sample["vector"])
        query_ids = sample["vec_id"].to_numpy()
        query_cells = self.index.nearest_cells(queries, self.probes)

        def count_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(
                    _MAX_PAIRS_PER_BATCH // len(queries)
                ):
                    rows = self.read(chunk["vector"])
                    ids = chunk["vec_id"].to_numpy()
                    matches = self.linked(rows, queries) & (ids[:, None] != query_ids)
                    rows = rows[matches.any(axis=1)]
                    matches = matches[matches.any(axis=1)]
                    cells = self.index.nearest_cells(rows, self.probes)
                    probed = (
                        _probe_mask(cells, query_cells[:, 0])
                        | _probe_mask(query_cells, cells[:, 0]).T
                    )
                    yield pa.record_batch(
                        {"links": [matches.sum()], "met": [(matches & probed).sum()]}
                    )

        counts = vectors.select("vec_id", "vector").mapInArrow(
            count_matches, "links bigint, met bigint"
        )
        return counts.select(F.try_divide(F.sum("met"), F.sum("links"))).first()[0]

    def itineraries(self, vectors: pa.Array, num_blocks: int) -> pa.StructArray:
        """Return each vector's probed cells: nearest first in `cells`, and by block in `stops`."""
        cells = self.index.nearest_cells(self.read(vectors), self.probes)
        sorted_cells = np.sort(cells, axis=1)
        block_ids = sorted_cells * num_blocks // self.index.cell_count
        is_block_start = np.diff(block_ids, axis=1, prepend=-1) != 0
        block_cells = as_list_array(
            np.diff(np.flatnonzero(is_block_start), append=is_block_start.size),
            sorted_cells.ravel(),
        )
        block_probes = pa.StructArray.from_arrays(
            [block_ids[is_block_start], block_cells], ["block", "visited"]
        )
        cell_lists = as_list_array(np.full(len(cells), self.probes), cells.ravel())
        return pa.StructArray.from_arrays(
            [cell_lists, as_list_array(is_block_start.sum(1), block_probes)],
            ["cells", "stops"],
        )

    def verify(self, members: pa.Table, queries: pa.Table) -> pa.Table:
        """Compare query vectors with the members of the cells they probe.

        Pairs are aggregated within the task. Returns each matched vector with its match count
        (`links`) and the `root` of its task-local connected component.
        """
        common_columns = ["vec_id", "copies", "vector"]
        rows = pa.concat_tables(
            [members.select(common_columns), queries.select(common_columns)]
        )
        ids = rows["vec_id"].to_numpy()
        copies = rows["copies"].to_numpy()
        vectors = self.read(rows["vector"])
        query_cells = queries["home"].to_numpy()
        member_probes = as_matrix(members["cells"], self.probes, np.int64)
        match_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for member_rows, query_indices in _iter_candidate_batches(
            member_probes[:, 0], queries["visited"].combine_chunks()
        ):
            query_rows = query_indices + len(members)
            matches = self.linked(vectors[member_rows], vectors[query_rows]) & (
                ids[member_rows, None] != ids[query_rows]
            )
            if matches.any():
                match_counts[query_rows] += copies[member_rows] @ matches
                # Avoid double counting: a member that probes the query's cell counts it there.
                match_counts[member_rows] += (
                    matches
                    & ~_probe_mask(
                        member_probes[member_rows], query_cells[query_indices]
                    )
                ) @ copies[query_rows]
                member_hits, query_hits = np.nonzero(matches)
                roots = union_edges(
                    roots, member_rows[member_hits], query_rows[query_hits]
                )
        is_connected = np.bincount(roots)[roots] > 1
        return pa.table(
            {"vec_id": ids, "links": match_counts, "root": ids[roots]}
        ).filter(is_connected)


def _probe_mask(probed_cells: np.ndarray, target_cells: np.ndarray) -> np.ndarray:
    """Return a mask of which `target_cells` appear in each row of `probed_cells`."""
    unique_targets, inverse = np.unique(target_cells, return_inverse=True)
    rows, cols = np.nonzero(np.isin(probed_cells, unique_targets))
    mask = np.zeros((len(probed_cells), len(unique_targets)), bool)
    mask[rows, np.searchsorted(unique_targets, probed_cells[rows, cols])] = True
    return mask[:, inverse]


def _iter_candidate_batches(
    member_cells: np.ndarray, probed_cells: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's member and query indices, in batches with a bounded number of pairs."""
    cells = probed_cells.flatten().to_numpy()
    order = np.argsort(cells)
    cells = cells[order]
    query_indices = pc.list_parent_indices(probed_cells).to_numpy()[order]
    for cell in np.unique(member_cells):
        member_indices = np.flatnonzero(member_cells == cell)
        cell_start, cell_end = np.searchsorted(cells, [cell, cell + 1])
        batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(member_indices))
        for start in range(cell_start, cell_end, batch_size):
            yield member_indices, query_indices[
                start : min(start + batch_size, cell_end)
            ]


def near_duplicate_vectors(
    df: DataFrame,
    column: str = "embedding",
    min_cosine: float = 0.9,
    target_recall: float = 0.98,
    cell_rows: int = 64,
    sample_rows: int = 16_384,
    tile_rows: int = TILE_ROWS,
    min_cluster_rows: int = 1024,
) -> DataFrame:
    """Match vectors with cosine similarity >= `min_cosine` and flag one to keep per component.

    Returns each `vec_id` with `n_links` (its match count), `component_id` (the smallest id in its
    connected component), `kept` (whether it has that id) and `sample_recall`. Vectors that are
    null, empty or zero, or contain a null or non-finite element, never match. Rows with a null id
    are dropped, duplicate ids keep their greatest vector, and short vectors are zero-padded.
    Other columns are ignored.

    Every match is verified, but some may be missed. The codebooks are trained on `sample_rows`
    vectors, targeting about `cell_rows` per cell. Every vector is indexed and probes enough cells
    to reach `target_recall`, both for pairs exactly at the threshold and for the brute-force
    matches of 1,024 sampled vectors. The latter recall is reported as `sample_recall`, which is
    null if those vectors have no matches.

    Identical vectors are searched once. A dense cluster of about `min_cluster_rows` or more
    near-duplicates gets a dedicated cell: intra-cluster match counts are derived from its size,
    and all matches outside the cluster are found. Other oversized cells are split into tiles,
    which count pairs without emitting them.
    """
    vector = F.when(F.exists(column, lambda x: x != 0), finite_or_null(F.col(column)))
    with scratch_tables(df.sparkSession) as write_scratch:
        vectors = write_scratch(deduplicate_by_vec_id(df, vector))
        dedup_aggs = [F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")]
        unique_vectors = write_scratch(
            vectors.dropna().groupBy("vector").agg(*dedup_aggs)
        )
        num_vectors, width = unique_vectors.select(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        matches = unique_vectors.select(
            "vec_id", F.lit(0).alias("links"), F.lit(0).alias("component")
        )
        recall = None
        if num_vectors:
            sample = collect_sample(unique_vectors, sample_rows, num_vectors)
            num_codewords = min(
                ceil(sqrt(num_vectors / cell_rows)),
                sample_rows // _SAMPLE_ROWS_PER_CODEWORD,
            )
            points = as_matrix(sample["vector"], max(width, 2))
            index = MultiIndex.fit(points, num_codewords)
            clusters = Crowds.find(points, min_cosine, min_cluster_rows / num_vectors)
            # Exclude dense clusters, whose many matches would mask the recall of other vectors.
            unclustered = sample.filter(
                clusters.place(sample["vector"]).field("crowd").is_null()
            )
            sample = unclustered if len(unclustered) else sample
            search, recall = _calibrate_probes(
                index, unique_vectors, sample, min_cosine, target_recall
            )
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            num_blocks = max(ceil(2 * num_vectors / tile_rows), parallelism)
            matches = _link_similar_vectors(
                unique_vectors, search, clusters, num_blocks, tile_rows, write_scratch
            )

        results_by_vector = unique_vectors.join(matches, "vec_id", "left").select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
        component = F.coalesce("component", "vec_id")
        return write_scratch_table(
            vectors.join(results_by_vector, "vector", "left").select(
                "vec_id",
                F.coalesce("links", F.lit(0)).alias("n_links"),
                component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"),
                F.lit(recall).cast("double").alias("sample_recall"),
            )
        )


def _calibrate_probes(
    index: MultiIndex,
    vectors: DataFrame,
    sample: pa.Table,
    min_cosine: float,
    target_recall: float,
) -> tuple[CellSearch, float | None]:
    """Tune the probe count for `target_recall` and return the search with its measured recall."""
    queries = sample[-_RECALL_ROWS:] if len(sample) > _RECALL_ROWS else sample
    query_matrix = np.resize(
        as_matrix(queries["vector"], index.width), (_RECALL_ROWS, index.width)
    )
    search = CellSearch(
        index, index.probes_for(query_matrix, min_cosine, target_recall), min_cosine
    )
    while True:
        recall = search.recall(vectors, queries)
        if (
            recall is None
            or recall >= target_recall
            or search.probes == index.cell_count
        ):
            return search, recall
        search = replace(search, probes=min(2 * search.probes, index.cell_count))


def _link_similar_vectors(
    unique_vectors: DataFrame,
    search: CellSearch,
    clusters: Crowds,
    num_blocks: int,
    tile_rows: int,
    write_scratch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the match count (`links`) and `component` of each distinct vector with a match."""

    @F.arrow_udf(
        "cells array<bigint>, stops array<struct<block: bigint, visited: array<bigint>>>"
    )
    def plan_probes(vectors: pa.Array) -> pa.Array:
        return search.itineraries(vectors, num_blocks)

    @F.arrow_udf(CLUSTER_ASSIGNMENT_SCHEMA)
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return clusters.place(vectors)

    assigned = unique_vectors.withColumns(
        {"way": plan_probes("vector"), "place": assign_clusters("vector")}
    )
    indexed = write_scratch(assigned.select(*unique_vectors.columns, "way", "place.*"))
    unclustered = indexed.filter("crowd IS NULL")
    clustered = indexed.filter("crowd IS NOT NULL")
    grid_members = unclustered.select(
        *unique_vectors.columns,
        "way.cells",
        F.expr(f"way.cells[0] * {num_blocks} div {search.index.cell_count}").alias(
            "block"
        ),
    )
    assigned_cell = F.coalesce("crowd", F.col("way.cells")[0]).alias("home")
    grid_queries = unclustered.select(
        *unique_vectors.columns, assigned_cell, F.inline("way.stops")
    )
    # A dense cluster acts as both a cell and a block. Its members do not probe grid cells.
    cluster_members = clustered.select(
        *unique_vectors.columns, F.array_repeat("crowd", search.probes), "crowd"
    )
    cluster_queries = indexed.select(
        *unique_vectors.columns, assigned_cell, F.explode("nearby").alias("block")
    )
    tile_matches = compare_in_tiles(
        grid_members.union(cluster_members),
        grid_queries.union(cluster_queries.withColumn("visited", F.array("block"))),
        "vec_id",
        lambda left, right: search.verify(left, right),
        "vec_id bigint, links bigint, root bigint",
        tile_rows,
    )
    matches = write_scratch(tile_matches.unionByName(_intra_cluster_links(clustered)))
    components = connected_components(
        matches.select("vec_id", "root").toDF("src", "dst")
    )
    match_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    return match_counts.join(components.withColumnRenamed("vertex", "vec_id"), "vec_id")


def _intra_cluster_links(members: DataFrame) -> DataFrame:
    """Return each member's intra-cluster match count (`links`) and its cluster's `root`."""
    size = F.sum("copies").alias("size")
    root = F.min("vec_id").alias("root")
    with_cluster_stats = members.join(
        F.broadcast(members.groupBy("crowd").agg(size, root)), "crowd"
    )
    return with_cluster_stats.select(
        "vec_id", (F.col("size") - F.col("copies")).alias("links"), "root"
    )
