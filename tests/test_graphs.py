"""Compare iterative jobs with brute-force results on stored posts and edge-case graphs."""

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random
from unittest.mock import Mock

import pytest
import regex

from tagtide.operators import graph
from tagtide.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    estimate_row_bytes,
)
from tagtide.plans.mentions import mention_communities, mention_hops, mention_influence
from tagtide.plans.subscriptions import expand_tracked_hashtags
from tagtide.sources.folders import FileSystem
from tagtide.workspace import get_shared_folder
from tests import brute_force
from tests.support import (
    simulate_executor_loss,
    rows_of,
    session_settings,
    make_df,
    read_input_rows,
    reference_tokenize,
)

EDGES_SCHEMA = "src string, dst string"


@pytest.fixture
def links(data_dir):
    edges = {
        (post["screen_name"].lower(), match[1].lower())
        for post in read_input_rows(data_dir, "posts")
        for token in (post["text"] or "").split(" ")
        if post["screen_name"] is not None
        and (match := re.match(r"@(\w+)", token, re.ASCII))
    }
    return {(author, target) for author, target in edges if author != target}


def test_mention_influence_matches_brute_force(spark, data_dir, links):
    rows = mention_influence(spark, data_dir).collect()
    expected = brute_force.page_rank(links, 20)
    assert {row.account: row.score for row in rows} == pytest.approx(
        expected, rel=1e-10
    )
    assert Counter({row.account: row.mentioners for row in rows}) == Counter(
        target for _, target in links
    )


def test_mention_hops_match_brute_force(spark, data_dir, links):
    adjacency = brute_force.build_adjacency(links)
    in_degrees = Counter(target for _, target in links)
    sources = sorted(adjacency, key=lambda account: (in_degrees[account], account))[
        -10:
    ]
    distances = {source: brute_force.distances(adjacency, source) for source in sources}
    expected = []
    for account in sorted(adjacency):
        paths = [
            (hops[account], source)
            for source, hops in distances.items()
            if account in hops
        ]
        expected.append((account, *min(paths, default=(None, None))))
    assert rows_of(mention_hops(spark, data_dir)) == expected


def test_mention_communities_match_brute_force(spark, data_dir, links):
    labels = brute_force.propagate_labels(
        [edge for edge in links if edge[::-1] in links], 10
    )
    sizes = Counter(labels.values())
    expected = sorted(
        (account, label, sizes[label]) for account, label in labels.items()
    )
    assert rows_of(mention_communities(spark, data_dir)) == expected


def test_expand_tracked_hashtags_matches_brute_force(spark, data_dir):
    keyword_pattern = regex.compile(r"(?i)(?<![\p{L}\p{N}_])vaccine(?![\p{L}\p{N}_])")
    texts = [
        post["text"] or ""
        for post in read_input_rows(data_dir, "posts")
        if post["lang"] == "en"
    ]
    tracked, expected = set(), []
    for iteration in range(1, 6):
        matched_texts = [
            text
            for text in texts
            if keyword_pattern.search(text) or tracked & set(reference_tokenize(text))
        ]
        counts = Counter(
            token
            for text in matched_texts
            for token in reference_tokenize(text)
            if token not in tracked
        )
        top_tokens = sorted(
            counts, key=lambda token: (counts[token], token), reverse=True
        )[:10]
        expected += [
            (iteration, rank, token, counts[token], len(matched_texts))
            for rank, token in enumerate(top_tokens, 1)
        ]
        tracked.update(top_tokens)
    assert rows_of(expand_tracked_hashtags(spark, data_dir)) == expected


@pytest.fixture(scope="module")
def shapes():
    """Return edges for a star (a third of the edges), a clique, a long path and an isolated pair."""
    star_edges = [("hub", f"leaf{i}") for i in range(15)]
    clique_edges = list(combinations(["hub", "c1", "c2", "c3", "c4"], 2))
    path_edges = list(pairwise(["c4", *(f"tail{i}" for i in range(12))]))
    return [*star_edges, *clique_edges, *path_edges, ("x", "y")]


@pytest.mark.usefixtures("either_join")
def test_directed_algorithms_on_edge_case_graph(spark, shapes):
    with graph.Graph(make_df(spark, EDGES_SCHEMA, shapes)) as directed:
        scores = {
            row.vertex: row.score for row in graph.page_rank(directed, 7).collect()
        }
        reachable = rows_of(
            graph.nearest_source(directed, make_df(spark, "vertex string", [("hub",)]))
        )
    assert scores == pytest.approx(brute_force.page_rank(shapes, 7), rel=1e-10)
    hops = brute_force.distances(brute_force.build_adjacency(shapes), "hub")
    assert reachable == sorted(
        (vertex, distance, "hub") for vertex, distance in hops.items()
    )


@pytest.mark.usefixtures("either_join")
def test_undirected_algorithms_on_edge_case_graph(spark, shapes):
    with graph.Graph(
        graph.symmetrize_edges(make_df(spark, EDGES_SCHEMA, shapes))
    ) as undirected:
        labels = dict(rows_of(graph.propagate_labels(undirected, 3)))
        cores = {
            row.vertex: row.core for row in graph.core_numbers(undirected).collect()
        }
    assert labels == brute_force.propagate_labels(shapes, 3)
    assert cores == brute_force.core_numbers(shapes)
    components_df = graph.connected_components(make_df(spark, EDGES_SCHEMA, shapes))
    assert dict(rows_of(components_df)) == brute_force.connected_components(shapes)


@pytest.mark.usefixtures("nothing_is_small")
def test_page_rank_recovers_from_executor_loss_before_each_iteration(spark, shapes):
    class ExecutorLossGraph(graph.Graph):
        def send(self, state):
            simulate_executor_loss(spark)
            return super().send(state)

    with ExecutorLossGraph(make_df(spark, EDGES_SCHEMA, shapes)) as directed:
        scores = {
            row.vertex: row.score for row in graph.page_rank(directed, 3).collect()
        }
    assert scores == pytest.approx(brute_force.page_rank(shapes, 3), rel=1e-10)


def test_total_broadcast_size_across_iterations_stays_within_single_join_limit(
    spark, shapes, monkeypatch
):
    broadcast_sizes = []
    original_join = LookupTable.join

    def record_size_and_join(table, *args, **kwargs):
        if table.is_small:
            sizes_df = table.rows.select(estimate_row_bytes(table.rows.schema))
            broadcast_sizes.extend(size for (size,) in sizes_df.collect())
        return original_join(table, *args, **kwargs)

    monkeypatch.setattr(LookupTable, "join", record_size_and_join)
    with (
        session_settings(spark, {BROADCAST_LIMIT_SETTING: 50_000}),
        graph.Graph(make_df(spark, EDGES_SCHEMA, shapes)) as directed,
    ):
        scores = {
            row.vertex: row.score for row in graph.page_rank(directed, 20).collect()
        }
    assert 0 < sum(broadcast_sizes) <= 50_000
    assert scores == pytest.approx(brute_force.page_rank(shapes, 20), rel=1e-10)


def test_query_planning_does_not_stall_over_many_iterations(spark):
    chain_df = spark.range(200_000).selectExpr("id AS src", "id + 1 AS dst")
    sizes_df = (
        graph.connected_components(chain_df, task_edges=0).groupBy("component").count()
    )
    assert rows_of(sizes_df) == [(0, 200_001)]


@pytest.mark.parametrize("task_edges", [300, 10**6])
def test_connected_components_on_long_chain(spark, task_edges):
    chain = [str(vertex_id) for vertex_id in Random(0).sample(range(3000), 3000)]
    shared_dir = get_shared_folder(spark)
    scratch_before = FileSystem(spark, shared_dir).names(shared_dir, "scratch-*")
    components_df = graph.connected_components(
        make_df(spark, EDGES_SCHEMA, pairwise(chain)), task_edges
    )
    assert dict(rows_of(components_df)) == dict.fromkeys(chain, "0")
    assert (
        FileSystem(spark, shared_dir).names(shared_dir, "scratch-*") == scratch_before
    )


def test_core_numbers_converge_in_few_iterations_on_long_chains(spark, monkeypatch):
    def make_vertices(prefix, count):
        return [f"{prefix}{i}" for i in range(count)]

    edges = [
        *combinations(make_vertices("clique", 6), 2),
        *pairwise(["clique0", *make_vertices("tail", 1000)]),
        *pairwise(
            [
                "clique1",
                *make_vertices("stem", 50),
                "knot",
                *make_vertices("loop", 50),
                "knot",
            ]
        ),
        *pairwise([*make_vertices("ring", 50), "ring0"]),
        *pairwise(make_vertices("line", 50)),
    ]
    send_spy = Mock(side_effect=graph.Graph.send)
    monkeypatch.setattr(graph.Graph, "send", lambda *args: send_spy(*args))
    with graph.Graph(
        graph.symmetrize_edges(make_df(spark, EDGES_SCHEMA, edges))
    ) as undirected:
        cores = {
            row.vertex: row.core for row in graph.core_numbers(undirected).collect()
        }
    assert cores == brute_force.core_numbers(edges)
    assert send_spy.call_count < 10
