"""Brute-force reference implementations of graph metrics, for small inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from functools import cached_property
from itertools import combinations, count

import numpy as np

# Connected four-node graphlets, keyed by sorted degree sequence.
SHAPES = {
    (1, 1, 2, 2): "path",
    (1, 1, 1, 3): "star",
    (2, 2, 2, 2): "cycle",
    (1, 2, 2, 3): "tailed_triangle",
    (2, 2, 3, 3): "diamond",
    (3, 3, 3, 3): "clique",
}


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def k_core_cells(cells: list[tuple], k: int) -> list[tuple]:
    """Return the k-core by repeatedly dropping cells with an item in fewer than ``k`` cells."""
    while True:
        degrees = Counter(item for cell in cells for item in cell)
        remaining = [cell for cell in cells if all(degrees[item] >= k for item in cell)]
        if len(remaining) == len(cells):
            return remaining
        cells = remaining


def core_numbers(cells: list[tuple]) -> dict:
    """Map each item to the largest ``k`` for which it belongs to the k-core."""
    coreness = {}
    for k in count(1):
        cells = k_core_cells(cells, k)
        if not cells:
            return coreness
        coreness.update((item, k) for cell in cells for item in cell)


class BruteForceGraph:
    def __init__(self, rows: Iterable[tuple]):
        self.edges = sorted(
            {(min(r), max(r)) for r in rows if None not in r and r[0] != r[1]}
        )
        self.near: dict[int, set[int]] = {}
        for a, b in self.edges:
            self.near.setdefault(a, set()).add(b)
            self.near.setdefault(b, set()).add(a)

    @cached_property
    def triangles(self) -> list[tuple]:
        return self.cliques(3)

    @cached_property
    def sides(self) -> list[tuple]:
        return [tuple(combinations(triangle, 2)) for triangle in self.triangles]

    @cached_property
    def corners(self) -> Counter:
        return Counter(node for triangle in self.triangles for node in triangle)

    @cached_property
    def support(self) -> Counter:
        return Counter(edge for triangle_edges in self.sides for edge in triangle_edges)

    def degree(self, node: int) -> int:
        return len(self.near[node])

    def common(self, *nodes: int) -> set[int]:
        return set.intersection(
            *sorted((self.near.get(node, set()) for node in nodes), key=len)
        )

    def cliques(self, size: int) -> list[tuple]:
        cliques = self.edges
        for _ in range(size - 2):
            cliques = [
                (*c, node) for c in cliques for node in self.common(*c) if node > c[-1]
            ]
        return cliques

    def shapes(self) -> dict[str, int]:
        subgraphs = {frozenset(edge) for edge in self.edges}
        for _ in range(2):
            subgraphs = {
                g | {neighbor}
                for g in subgraphs
                for node in g
                for neighbor in self.near[node] - g
            }
        counts = Counter(
            tuple(sorted(len(self.near[node] & g) for node in g)) for g in subgraphs
        )
        return {graphlet: counts[degrees] for degrees, graphlet in SHAPES.items()}

    def suggestions(self, top: int) -> list[tuple]:
        results = []
        for node, neighbors in self.near.items():
            candidates = set(self.near) - neighbors - {node}
            ranked = sorted(
                (-len(self.common(node, candidate)), candidate)
                for candidate in candidates
            )
            results += [
                (node, i + 1, c, -n) for i, (n, c) in enumerate(ranked[:top]) if n <= -2
            ]
        return results

    def ranks(self) -> dict[int, float]:
        node_index = {node: i for i, node in enumerate(self.corners)}
        arcs = [
            (*edge[::step], n) for edge, n in self.support.items() for step in (1, -1)
        ]
        src, dst = (
            np.array([node_index[arc[endpoint]] for arc in arcs]) for endpoint in (0, 1)
        )
        transition_probs = np.array([n / (2 * self.corners[a]) for a, _, n in arcs])
        scores = np.zeros(len(node_index))
        for _ in range(200):
            scores = 0.15 / len(node_index) + 0.85 * np.bincount(
                dst, scores[src] * transition_probs
            )
        return dict(zip(node_index, scores))

    def modularity(self, community: dict[int, int]) -> float:
        internal_count = sum(
            len({community[node] for node in t}) == 1 for t in self.triangles
        )
        volumes = Counter(community[node] for t in self.triangles for node in t)
        total = len(self.triangles)
        return internal_count / total - sum(
            (volume / 3 / total) ** 3 for volume in volumes.values()
        )


def roc_auc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    scores, labels = (np.array(column) for column in zip(*scores_and_labels))
    return float(
        np.mean(np.sign(scores[labels, None] - scores[None, ~labels]) / 2 + 0.5)
    )
