"""Compare a graph against degree-preserving random graphs (the configuration model)."""

from __future__ import annotations

import sys
from functools import partial
from statistics import mean, stdev

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tricorn.graph import Graph
from tricorn.operators.counting import count_edges_and_triangles
from tricorn.plans.blocks import Inbox, map_blocks_to_rows, block_count, deal
from tricorn.plans.rows import aggregate
from tricorn.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rewire_graph(graph: Graph, trial: int, seed: int = 0) -> Graph:
    """Split each edge into two stubs, pair them at random, and drop self-loops and duplicates.

    Stubs (half-edges) are globally sorted by hash, and consecutive stubs are paired into edges.
    """
    return Graph.from_rows(_random_stub_pairs(graph, trial, seed))


def triangle_significance(graph: Graph, n: int = 10, seed: int = 0) -> DataFrame:
    """Return ``trial, edges, triangles, z_score`` for the graph (trial 0) and ``n`` rewired graphs.

    ``z_score`` uses the mean and sample standard deviation of the rewired graphs' triangle counts,
    and is null if those counts do not vary. The rewired graphs are never materialized.
    """
    results = [count_edges_and_triangles(graph.edges.df, graph).first()]
    for trial in range(1, n + 1):
        # Materializing the totals frees the trial's shuffle files.
        totals = materialize(
            count_edges_and_triangles(_random_stub_pairs(graph, trial, seed), graph)
        )
        results.append(totals.df.first())
        totals.release()
    rewired_counts = [triangles for _, triangles in results[1:]]
    std_dev = stdev(rewired_counts) if n > 1 else 0
    report = [
        (
            trial,
            edges,
            triangles,
            (triangles - mean(rewired_counts)) / std_dev if std_dev else None,
        )
        for trial, (edges, triangles) in enumerate(results)
    ]
    schema = "trial INT, edges BIGINT, triangles BIGINT, z_score DOUBLE"
    return graph.spark.createDataFrame(report, schema)


def _random_stub_pairs(graph: Graph, trial: int, seed: int) -> DataFrame:
    """Return ``src, dst`` rows formed by pairing consecutive stubs in hash (``draw``) order.

    Each block sorts one hash range. An unpaired last stub is matched with the next block's first.
    """
    blocks = block_count(graph.spark, 2 * graph.edges.rows)
    stubs = graph.arcs().selectExpr(
        f"xxhash64({seed}L, {trial}L, src, dst) AS draw", "src"
    )
    block_expr = (
        f"shiftright((shiftright(draw, 32) + {2**31}L) * {blocks}, 32) AS block"
    )
    block_stats = aggregate(
        stubs.selectExpr("*", block_expr),
        ["block"],
        halves="count(*)",
        first="min_by(src, draw)",
    )
    taken, partners, unpaired_block = set(), {}, None
    for block_id, stub_count, first_node in sorted(block_stats.collect()):
        if unpaired_block is not None:
            partners[unpaired_block] = first_node
            taken.add(block_id)
        unpaired_block = block_id if (stub_count - (block_id in taken)) % 2 else None
    kernel = partial(_pair_stubs, taken=taken, partners=partners)
    return map_blocks_to_rows(
        deal(stubs, blocks, _range_partition_ids),
        blocks,
        kernel,
        "src BIGINT, dst BIGINT",
    )


def _range_partition_ids(draws: np.ndarray, blocks: int) -> np.ndarray:
    return ((draws >> 32) + 2**31) * blocks >> 32


def _pair_stubs(inbox: Inbox, taken: set[int], partners: dict[int, int]) -> dict:
    draws, nodes, counts = inbox.columns("rows")
    order = np.argsort(draws, kind="stable")
    if not np.diff(draws[order]).all():
        order = np.lexsort([nodes, draws])
    nodes = nodes[order].repeat(counts[order])[int(inbox.block in taken) :]
    if inbox.block in partners:
        nodes = np.append(nodes, partners[inbox.block])
    return {"src": nodes[::2], "dst": nodes[1::2]}
