"""Find common neighbours for large sets of pairs, where a join would shuffle all arcs twice.

The block holding a pair's lower-degree endpoint enumerates its neighbours. Each yields a *probe*
for the edge from that neighbour to the higher-degree endpoint. Probes and edges are then
hash-partitioned by both node ids, so a probe is co-located with its edge if that edge exists.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.plans.blocks import (
    Inbox,
    map_blocks_to_rows,
    deal,
    home,
    run_superstep,
    scatter,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROBE_BATCH_SIZE = 1_000_000


def probe_common_neighbors(
    pairs: DataFrame, arcs: DataFrame, hubs: list[int], blocks: int
) -> DataFrame:
    """Return a row per pair and common neighbour ``w``, plus ``w = high`` if the pair is an edge.

    ``pairs`` has the columns ``low`` (never in ``hubs``), ``high`` and any extra integer columns.
    """
    required_arcs = arcs.where(
        ~F.col("src").isin(hubs) | F.col("dst").isin(hubs)
    ).select("src", "dst")
    partitioned = deal(required_arcs, blocks).unionByName(
        deal(pairs, blocks).withColumn("kind", F.lit("pairs"))
    )
    names = [*pairs.columns, "w"]
    messages = run_superstep(
        partitioned,
        blocks,
        partial(_send_probes, width=len(names), hubs=hubs, blocks=blocks),
    )
    schema = ", ".join(f"{name} BIGINT" for name in names)
    return map_blocks_to_rows(
        messages, blocks, partial(_match_probes, names=names), schema
    )


def _send_probes(
    inbox: Inbox, width: int, hubs: list[int], blocks: int
) -> Iterator[dict]:
    (src, dst, _), pairs = inbox.rows(2), inbox.columns("pairs", width)[:-1]
    src_is_hub, dst_is_hub = np.isin([src, dst], np.array(hubs, np.int64))
    is_canonical = np.where(src_is_hub == dst_is_hub, src < dst, dst_is_hub)
    edges = [src[is_canonical], dst[is_canonical]]
    yield from scatter("edges", _block_for_pair(*edges, blocks), edges, rising=1)

    pairs = pairs.take(np.argsort(pairs[0]), axis=1)
    end_offsets = np.searchsorted(src, pairs[0], side="right")
    degrees = end_offsets - np.searchsorted(src, pairs[0])
    split_points = np.flatnonzero(np.diff(np.cumsum(degrees) // PROBE_BATCH_SIZE)) + 1
    for batch in np.split(np.arange(len(degrees)), split_points):
        batch_degrees = degrees[batch]
        neighbors = dst[
            np.repeat(end_offsets[batch] - np.cumsum(batch_degrees), batch_degrees)
            + np.arange(batch_degrees.sum())
        ]
        probes = [*pairs.take(batch.repeat(batch_degrees), axis=1), neighbors]
        yield from scatter(
            "probes", _block_for_pair(probes[1], neighbors, blocks), probes, rising=1
        )


def _block_for_pair(src: np.ndarray, dst: np.ndarray, blocks: int) -> np.ndarray:
    return home(pd.util.hash_array(src) + pd.util.hash_array(dst), blocks)


def _match_probes(inbox: Inbox, names: list[str]) -> dict:
    probes = inbox.columns("probes", len(names))
    endpoints = np.sort(np.hstack([probes[[1, -1]], inbox.columns("edges", 2)]), axis=0)
    (src_codes, _), (dst_codes, dst_ids) = map(pd.factorize, endpoints)
    probe_keys, edge_keys = np.split(
        src_codes * len(dst_ids) + dst_codes, [probes.shape[1]]
    )
    is_match = pd.Index(probe_keys).isin(edge_keys) | (probes[1] == probes[-1])
    return dict(zip(names, probes.compress(is_match, axis=1)))
