"""Graph algorithms as repeated joins and aggregations over `(src, dst)` edge rows.

Every iteration is checkpointed to the shared directory, so losing an executor costs at most one
iteration. Messages to a vertex with high in-degree are combined map-side, and the edges of a
vertex with high out-degree are spread over several tasks.
"""

from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.forests import merge_components_locally
from tagtide.operators.joins import (
    LookupTable,
    SaltedRows,
    get_broadcast_limit,
    lookup_join,
)
from tagtide.workspace import materialize, scratch_tables, write_scratch_table

_LEVELS_PER_CHECKPOINT = 8

# Broadcast a state only if the remaining budget covers this many broadcasts of the same size.
_BROADCAST_BUDGET_STEPS = 16


def symmetrize_edges(edges: DataFrame, *keep: str) -> DataFrame:
    """Return every edge and its reverse, both with the `keep` columns."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(forward, backward)), *keep)


class Graph:
    """Distinct directed edges, materialized for repeated traversal. Use as a context manager.

    Every broadcast passes through the driver, so all iterations share the budget that
    `spark.tagtide.broadcastBytes` sets for a single join.
    """

    def __init__(self, edges: DataFrame):
        self.edges = write_scratch_table(edges.select("src", "dst"))
        self._pinned: SaltedRows | None = None
        self._allowance = get_broadcast_limit(edges.sparkSession)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._pinned is not None:
            self._pinned.rows.unpersist()

    def degrees(self) -> DataFrame:
        """Return `vertex`, `out_degree` and `in_degree` for every vertex that has an edge."""
        endpoints = self.edges.select(
            F.posexplode(F.array("src", "dst")).alias("end", "vertex")
        )
        return endpoints.groupBy("vertex").agg(
            F.count_if(F.col("end") == 0).alias("out_degree"),
            F.count_if(F.col("end") == 1).alias("in_degree"),
        )

    def send(self, state: LookupTable) -> DataFrame:
        """Send each `state` row along its vertex's outgoing edges, setting `vertex` to the receiver.

        The edges are not reshuffled on each call: a small state is broadcast, and a large one is
        shuffled to match edges that are partitioned once for all iterations.
        """
        if self._reserve_broadcast(state):
            joined = state.join(self.edges, ["src"], rename={"vertex": "src"})
        else:
            self._pinned = self._pinned or SaltedRows(self.edges, ["src"]).pin()
            joined = self._pinned.join(state.rows.withColumnRenamed("vertex", "src"))
        return joined.drop("src").withColumnRenamed("dst", "vertex")

    def attach(self, state: LookupTable, df: DataFrame) -> DataFrame:
        """Join `state` to `df` on `vertex`."""
        if self._reserve_broadcast(state):
            return state.join(df, ["vertex"])
        return SaltedRows(df, ["vertex"]).join(state.rows)

    def _reserve_broadcast(self, state: LookupTable) -> bool:
        if state.bytes * _BROADCAST_BUDGET_STEPS > self._allowance:
            return False
        self._allowance -= state.bytes
        return True


def page_rank(graph: Graph, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run PageRank for `iterations` rounds and return each `vertex`, `score` and `in_degree`.

    The score of a dangling vertex (one without outgoing edges) is distributed over all vertices.
    """
    dangling_mass = F.coalesce(
        F.sum(F.when(F.col("out_degree") == 0, F.col("score"))), F.lit(0.0)
    )
    # Scores stay scaled by the number of vertices, which is known only after this first pass.
    state = LookupTable(
        graph.degrees().withColumn("score", F.lit(1.0)), stranded=dangling_mass
    )
    num_vertices = max(state.count, 1)
    contribution = (F.col("score") / F.col("out_degree")).alias("score")
    degrees = [F.max(name).alias(name) for name in ("out_degree", "in_degree")]
    zero_scores = state.rows.withColumn("score", F.lit(0.0))
    for _ in range(iterations if state.count else 0):
        base_score = 1 - damping + damping * state.metrics["stranded"] / num_vertices
        messages = graph.send(state).select("vertex", contribution)
        grouped = zero_scores.unionByName(messages, allowMissingColumns=True).groupBy(
            "vertex"
        )
        score = (base_score + damping * F.sum("score")).alias("score")
        state = LookupTable(grouped.agg(*degrees, score), stranded=dangling_mass)
    return state.rows.select(
        "vertex", (F.col("score") / num_vertices).alias("score"), "in_degree"
    )


def nearest_source(graph: Graph, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from every `vertex` in `sources`, with no depth limit.

    Returns each reachable `vertex` with its `hops` and the smallest `source` at that distance.
    """
    start = sources.select("vertex", F.lit(0).cast("long").alias("hops"))
    frontier = LookupTable(start.withColumn("source", F.col("vertex")))
    levels = [frontier.rows]
    aggregates = [(F.min("hops") + 1).alias("hops"), F.min("source").alias("source")]
    while frontier.count:
        visited = reduce(DataFrame.unionByName, levels)
        if len(levels) == _LEVELS_PER_CHECKPOINT:
            visited = materialize(visited)
            levels = [visited]
        reached = graph.send(frontier).groupBy("vertex").agg(*aggregates)
        frontier = LookupTable(reached.join(visited, "vertex", "left_anti"))
        levels.append(frontier.rows)
    return reduce(DataFrame.unionByName, levels)


def propagate_labels(graph: Graph, iterations: int) -> DataFrame:
    """Return each `vertex` and its `label` after `iterations` rounds of synchronous propagation.

    A vertex takes the most frequent label among itself and its neighbours, breaking ties by the
    smallest label. The edges must be symmetric.
    """
    vertices = graph.edges.select(F.col("src").alias("vertex")).distinct()
    state = LookupTable(vertices.withColumn("label", F.col("vertex")))
    top_label = F.min(F.struct(-F.col("votes"), "label", "own")).alias("winner")
    for _ in range(iterations):
        messages = graph.send(state).select(
            "vertex", "label", F.lit(False).alias("own")
        )
        votes = messages.union(state.rows.select("vertex", "label", F.lit(True)))
        counts = votes.groupBy("vertex", "label").agg(
            F.count("*").alias("votes"), F.max("own").alias("own")
        )
        labels = (
            counts.groupBy("vertex")
            .agg(top_label)
            .select("vertex", "winner.label", "winner.own")
        )
        state = LookupTable(labels, changed=F.count_if(~F.col("own")))
        if not state.metrics["changed"]:
            break
    return state.rows.select("vertex", "label")


def core_numbers(graph: Graph) -> DataFrame:
    """Return each `vertex` with its `degree` and exact `core` number. Edges must be symmetric.

    An update would propagate along a chain of degree-2 vertices one hop per iteration. All vertices
    in a chain have the same core number, so each chain is first contracted to a single vertex.
    """
    degrees = LookupTable(
        graph.degrees().select("vertex", F.col("out_degree").alias("degree"))
    )
    chain_edges = graph.edges.filter(F.col("src") < F.col("dst"))
    for endpoint in ("src", "dst"):
        chain_edges = degrees.join(chain_edges, [endpoint], rename={"vertex": endpoint})
        chain_edges = chain_edges.filter(F.col("degree") == 2).drop("degree")
    chains = LookupTable(connected_components(chain_edges))
    edges = graph.edges
    for endpoint in ("src", "dst"):
        joined = chains.join(edges, [endpoint], "left", {"vertex": endpoint})
        edges = joined.withColumn(endpoint, F.coalesce("component", endpoint)).drop(
            "component"
        )
    with Graph(edges.filter(F.col("src") != F.col("dst"))) as contracted:
        cores = _refine_core_numbers(contracted)

    members = chains.join(degrees.rows, ["vertex"], "left")
    members = members.withColumn("component", F.coalesce("component", "vertex"))
    # A chain that forms a cycle has no edges left after contraction; its core number is 2.
    return cores.join(members, ["component"], "left", {"vertex": "component"}).select(
        "vertex", "degree", F.coalesce("core", F.lit(2)).alias("core")
    )


def _refine_core_numbers(graph: Graph) -> LookupTable:
    """Compute the `core` number of each `vertex`, counting parallel edges separately.

    Each vertex starts at its degree and takes the h-index of its neighbours' values whenever one
    of them decreases. This converges to the core numbers (Montresor et al., "Distributed k-Core
    Decomposition"). After the first iterations, only the few edges near an update carry messages.
    """
    # The window runs over a histogram: one row per distinct value, however many neighbours share it.
    descending_window = Window.partitionBy("asker").orderBy(F.desc("core"))
    h_candidate = F.least("core", F.sum("count").over(descending_window))
    degrees = graph.edges.groupBy(F.col("src").alias("vertex")).agg(
        F.count("*").alias("core")
    )
    state = LookupTable(degrees)
    neighbour_cores = graph.send(state).withColumnRenamed("vertex", "asker")
    while True:
        histogram = (
            neighbour_cores.groupBy("asker", "core")
            .count()
            .withColumn("core", h_candidate)
        )
        h_indexes = histogram.groupBy("asker").agg(F.max("core"))
        estimates = (
            state.rows.select("vertex", "core").union(h_indexes).groupBy("vertex")
        )
        decreased = (F.min("core") < F.max("core")).alias("fell")
        state = LookupTable(
            estimates.agg(F.min("core").alias("core"), decreased),
            fallen=F.count_if("fell"),
        )
        if not state.metrics["fallen"]:
            return state
        affected = graph.send(
            LookupTable(state.rows.filter("fell").select("vertex"))
        ).distinct()
        requests = graph.send(
            LookupTable(affected.withColumn("asker", F.col("vertex")))
        )
        neighbour_cores = graph.attach(state, requests)


def connected_components(edges: DataFrame, task_edges: int = 500_000) -> DataFrame:
    """Label each `vertex` of undirected `edges` with the smallest vertex in its `component`.

    Each iteration merges every vertex into the neighbour with the lowest hash. This shrinks the
    graph by a constant factor, so even a long chain takes a logarithmic number of iterations
    (Bögeholz et al., "In-database Connected Component Analysis"). Once an iteration leaves at most
    `task_edges` edges, a single task merges the remaining components.
    """
    merges: list[LookupTable] = []
    with scratch_tables(edges.sparkSession) as write_table:
        edges = write_table(edges.select("src", "dst"))
        while not merges or edges.count() > task_edges:
            merges.append(LookupTable(_choose_merge_targets(edges, seed=len(merges))))
            edges = write_table(_contract_edges(edges, merges[-1]))
        roots = LookupTable(merge_components_locally(edges))

    # Resolve the merges in reverse so the small tables from later iterations are joined first.
    for merge in reversed(merges):
        resolved = roots.join(
            merge.rows, ["into"], "left", {"into": "root", "vertex": "into"}
        )
        roots = LookupTable(
            resolved.select("vertex", F.coalesce("root", "into").alias("into"))
        )
    component_ids = roots.rows.groupBy("into").agg(F.min("vertex").alias("component"))
    return lookup_join(roots.rows, component_ids, ["into"]).select(
        "vertex", "component"
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Choose the merge target `into` for each `vertex`: itself or a neighbour, by lowest hash."""
    candidates = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("into"),
        )
        for endpoint in ("src", "dst")
    ]
    neighbours = symmetrize_edges(edges).groupBy(F.col("src").alias("vertex"))
    return neighbours.agg(F.min(F.least(*candidates)).into.alias("into"))


def _contract_edges(edges: DataFrame, merges: LookupTable) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint in ("src", "dst"):
        joined = merges.join(edges, [endpoint], rename={"vertex": endpoint})
        edges = joined.withColumn(endpoint, F.col("into")).drop("into")
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )
