"""One-off edge and triangle counts that need no materialized adjacency lists.

Each node's block pairs its higher neighbours and sends these wedges to the blocks that could hold
their closing edges. Wedges are shuffled sorted and compressed, and no task decompresses them all
at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tricorn.graph import Graph
from tricorn.plans.blocks import (
    Inbox,
    map_blocks_to_rows,
    block_count,
    deal,
    distinct,
    home,
    merge_counts,
    make_message,
    run_superstep,
    scatter,
    unpack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEDGES_PER_MESSAGE = 250_000
# Number of compressed wedges that use about as much memory as one decompressed edge.
WEDGES_PER_ROW = 40


def count_edges_and_triangles(edges: DataFrame, reference_graph: Graph) -> DataFrame:
    """Return one row with the exact ``edges`` and ``triangles`` counts of a ``src, dst`` edge list.

    Self-loops and duplicates are ignored. The degrees of ``reference_graph`` determine the node
    ordering and block count, so they should approximate those of the input.
    """
    messages, blocks = _build_wedge_messages(edges, reference_graph, with_apexes=False)
    counts = map_blocks_to_rows(
        messages, blocks, _count_block_totals, "edges BIGINT, triangles BIGINT"
    )
    return counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )


def count_triangles_by_node(graph: Graph) -> DataFrame:
    """Return ``id, triangles`` for each node in at least one triangle."""
    messages, blocks = _build_wedge_messages(graph.edges.df, graph, with_apexes=True)
    partial_counts = run_superstep(
        messages, blocks, partial(_send_node_counts, blocks=blocks)
    )
    return map_blocks_to_rows(
        partial_counts, blocks, _sum_node_counts, "id BIGINT, triangles BIGINT"
    )


def _build_wedge_messages(
    edges: DataFrame, reference_graph: Graph, with_apexes: bool
) -> tuple[DataFrame, int]:
    """Return the edge and wedge messages, and the number of blocks."""
    num_edges = reference_graph.edges.rows
    estimated_wedges = reference_graph.nodes.df.selectExpr(
        f"sum(least(pow(degree, 2), {2 * num_edges})) / 6"
    ).first()[0]
    blocks = block_count(
        reference_graph.spark, num_edges + int(estimated_wedges or 0) // WEDGES_PER_ROW
    )
    oriented_edges = reference_graph.toward_heavy(edges.where("src != dst")).select(
        "src", "dst_degree", "dst"
    )
    kernel = partial(_send_wedges, blocks=blocks, with_apexes=with_apexes)
    return run_superstep(deal(oriented_edges, blocks), blocks, kernel), blocks


def _send_wedges(inbox: Inbox, blocks: int, with_apexes: bool) -> Iterator[dict]:
    apexes, _, neighbors, _ = inbox.rows(3)
    yield make_message("edges", inbox.block, [apexes, neighbors], rising=1)
    end_offsets = np.searchsorted(apexes, apexes, side="right")
    wedge_counts = end_offsets - np.arange(len(apexes)) - 1
    v_indices = np.flatnonzero(wedge_counts)
    target_blocks = home(neighbors[v_indices], blocks)
    order = np.lexsort([neighbors[v_indices], target_blocks])
    v_indices = v_indices[order]
    target_blocks = target_blocks[order]
    is_boundary = (np.diff(target_blocks) != 0) | (
        np.diff(np.cumsum(wedge_counts[v_indices]) // WEDGES_PER_MESSAGE) != 0
    )
    for batch in (
        np.split(v_indices, np.flatnonzero(is_boundary) + 1) if v_indices.size else []
    ):
        batch_counts = wedge_counts[batch]
        w_indices = np.repeat(
            end_offsets[batch] - np.cumsum(batch_counts), batch_counts
        ) + np.arange(batch_counts.sum())
        # Delta-encode the second column only for long lists, where gaps are much smaller than ids.
        num_delta_cols = 2 if batch_counts.mean() > 16 else 1
        [block] = home(neighbors[batch[:1]], blocks)
        wedges = [neighbors[batch].repeat(batch_counts), neighbors[w_indices]]
        if with_apexes:
            wedges.append(apexes[batch].repeat(batch_counts))
        yield make_message("wedges", block, wedges, rising=num_delta_cols)


def _count_block_totals(inbox: Inbox) -> dict:
    num_edges = sum(message["length"] for message in inbox.of("edges"))
    return {
        "edges": [num_edges],
        "triangles": [sum(batch.shape[1] for batch in _closed_wedges(inbox))],
    }


def _send_node_counts(inbox: Inbox, blocks: int) -> Iterator[dict]:
    counts = merge_counts(
        (distinct([batch.ravel()]) for batch in _closed_wedges(inbox)), width=1
    )
    return scatter("rows", home(counts[0], blocks), counts, rising=1)


def _sum_node_counts(inbox: Inbox) -> dict:
    return dict(zip(["id", "triangles"], inbox.rows(1)))


def _closed_wedges(inbox: Inbox) -> Iterator[np.ndarray]:
    src, dst = inbox.columns("edges", 2)
    (src_codes, src_uniques), (dst_codes, dst_uniques) = (
        pd.Index(src).factorize(),
        pd.Index(dst).factorize(),
    )
    edge_keys = pd.Index(src_codes * len(dst_uniques) + dst_codes)
    bits = len(src).bit_length() + 4
    # A single-hash Bloom filter rejects most open wedges faster than an exact index lookup.
    bloom_filter = np.zeros(2**bits, dtype=bool)
    bloom_filter[_hash_slots(src, dst, bits)] = True
    for wedges in map(unpack, inbox.of("wedges")):
        candidates = wedges.compress(
            bloom_filter[_hash_slots(*wedges[:2], bits)], axis=1
        )
        v = src_uniques.get_indexer(candidates[0])
        w = dst_uniques.get_indexer(candidates[1])
        is_edge = (
            (v >= 0) & (w >= 0) & (edge_keys.get_indexer(v * len(dst_uniques) + w) >= 0)
        )
        yield candidates.compress(is_edge, axis=1)


def _hash_slots(src: np.ndarray, dst: np.ndarray, bits: int) -> np.ndarray:
    hashes = (src * 0x2545F4914F6CDD1D + dst) * 0x61C8864680B583EB
    return (hashes >> 64 - bits) & (2**bits - 1)
