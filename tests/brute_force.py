"""Brute-force reference implementations of the iterative algorithms, using Python sets and dicts."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

Edges = Iterable[tuple[str, str]]


def build_adjacency(edges: Edges, both_ways: bool = False) -> dict[str, set[str]]:
    """Map each vertex to its out-neighbours, treating edges as undirected if `both_ways` is set."""
    adjacency: dict[str, set[str]] = {}
    for source, target in edges:
        adjacency.setdefault(source, set()).add(target)
        adjacency.setdefault(target, set()).update([source] if both_ways else [])
    return adjacency


def page_rank(edges: Edges, iterations: int) -> dict[str, float]:
    """Score vertices by PageRank with a damping factor of 0.85."""
    adjacency = build_adjacency(edges)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        dangling_mass = sum(
            scores[vertex] for vertex in adjacency if not adjacency[vertex]
        )
        contributions = dict.fromkeys(adjacency, dangling_mass / len(adjacency))
        for vertex, neighbours in adjacency.items():
            for neighbour in neighbours:
                contributions[neighbour] += scores[vertex] / len(neighbours)
        scores = {
            vertex: 0.15 / len(adjacency) + 0.85 * contributions[vertex]
            for vertex in adjacency
        }
    return scores


def distances(adjacency: dict[str, set[str]], source: str) -> dict[str, int]:
    """Return the hop count from `source` to each reachable vertex, using breadth-first search."""
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency[vertex] - hops.keys():
            hops[neighbour] = hops[vertex] + 1
            queue.append(neighbour)
    return hops


def connected_components(edges: Edges) -> dict[str, str]:
    """Map each vertex to the smallest vertex in its connected component."""
    adjacency = build_adjacency(edges, both_ways=True)
    component_ids: dict[str, str] = {}
    for vertex in sorted(adjacency):
        if vertex not in component_ids:
            component_ids |= dict.fromkeys(distances(adjacency, vertex), vertex)
    return component_ids


def propagate_labels(edges: Edges, iterations: int) -> dict[str, str]:
    """Run label propagation, assigning each vertex its neighbourhood's most frequent label."""
    adjacency = build_adjacency(edges, both_ways=True)
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(iterations):
        label_counts = {
            vertex: Counter(labels[v] for v in neighbours | {vertex})
            for vertex, neighbours in adjacency.items()
        }
        labels = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in label_counts.items()
        }
    return labels


def core_numbers(edges: Edges) -> dict[str, int]:
    """Compute k-core numbers by repeatedly removing the vertex of lowest degree."""
    adjacency = build_adjacency(edges, both_ways=True)
    cores, k = {}, 0
    while adjacency:
        vertex = min(adjacency, key=lambda candidate: len(adjacency[candidate]))
        k = cores[vertex] = max(k, len(adjacency[vertex]))
        for neighbour in adjacency.pop(vertex):
            adjacency[neighbour].remove(vertex)
    return cores


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group key-value pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def count_itemsets(basket_items: Iterable[tuple], size: int) -> Counter:
    """Count the baskets that contain each sorted itemset of `size` items."""
    baskets = group_by_key(basket_items).values()
    return Counter(
        itemset for items in baskets for itemset in combinations(sorted(items), size)
    )
