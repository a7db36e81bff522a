"""Python kernels that each process a bounded chunk of data partitioned by Spark."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_BATCH_ROWS = 10_000
SPLITS_PER_SEARCH = 16
PAIRS_PER_BATCH = 500_000
# Number of low bits in a node's hub bitmask that identify one hub each. Other bits are shared.
OWN_MARKS = 16
# A row is either a clique (``apex`` plus ``rest``) or one split of an unfinished search.
SEARCH_SCHEMA = pa.schema(
    {
        "apex": pa.int64(),
        "rest": pa.list_(pa.int64()),
        "rim": pa.list_(pa.int64()),
        "near": pa.list_(pa.binary()),
        "branches": pa.list_(pa.binary()),
    }
)

# Bron-Kerbosch state as bitsets over an apex's neighbourhood: (clique, candidates, excluded).
Branch = tuple[int, int, int]


def search_rims(
    batches: Iterable[pa.RecordBatch], steps: int
) -> Iterator[pa.RecordBatch]:
    """Search each apex's neighbourhood for maximal cliques, exploring up to ``steps`` branches.

    Input rows are ``apex, v, closers`` and must be sorted by apex. Each neighbourhood is stored
    as adjacency bitsets, one bit per node pair, and never as an edge list.
    """

    def generate_rows() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in batch.to_pandas().itertuples(index=False)
        )
        for apex, apex_rows in groupby(rows, key=lambda row: row[0]):
            node_ids, adjacency = _adjacency_bitsets(apex_rows)
            yield from _bron_kerbosch(
                apex, node_ids, adjacency, [(0, (1 << len(node_ids)) - 1, 0)], steps
            )

    return _to_record_batches(generate_rows())


def resume_searches(
    batches: Iterable[pa.RecordBatch], steps: int
) -> Iterator[pa.RecordBatch]:
    """Resume each split of an unfinished search for up to ``steps`` more branches."""

    def generate_rows() -> Iterator[dict]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            adjacency = list(map(int.from_bytes, split["near"]))
            stack = list(batched(map(int.from_bytes, split["branches"]), 3))
            yield from _bron_kerbosch(
                split["apex"], split["rim"], adjacency, stack, steps
            )

    return _to_record_batches(generate_rows())


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Batch rows, flushing after every search split because it holds an entire neighbourhood."""
    buffer = []
    for row in rows:
        buffer.append(row)
        if len(buffer) == OUTPUT_BATCH_ROWS or "rim" in row:
            yield pa.RecordBatch.from_pylist(buffer, SEARCH_SCHEMA)
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, SEARCH_SCHEMA)


def _adjacency_bitsets(rows: Iterable[tuple]) -> tuple[list[int], list[int]]:
    """Return a neighbourhood's node ids and adjacency bitsets, indexed by position in the id list."""
    node_index = defaultdict(count().__next__)
    adjacency = defaultdict(int)
    for _, v, neighbor_ids in rows:
        neighbors, node_bit = [
            node_index[w] for w in neighbor_ids.tolist()
        ], 1 << node_index[v]
        adjacency[node_index[v]] |= sum(1 << neighbor for neighbor in neighbors)
        for neighbor in neighbors:
            adjacency[neighbor] |= node_bit
    return list(node_index), [adjacency[node] for node in node_index.values()]


def _bron_kerbosch(
    apex: int,
    node_ids: list[int],
    adjacency: list[int],
    stack: list[Branch],
    steps: int,
) -> Iterator[dict]:
    """Run Bron-Kerbosch with pivoting. Branches left after ``steps`` become resumable splits."""
    for _ in range(steps):
        if not stack:
            return
        clique, candidates, excluded = stack.pop()
        # A candidate adjacent to all other candidates is in every maximal clique of this branch.
        for node in _iter_set_bits(candidates):
            if candidates & ~adjacency[node] == 1 << node:
                clique |= 1 << node
                candidates, excluded = (
                    candidates & adjacency[node],
                    excluded & adjacency[node],
                )
        if not candidates:
            if not excluded:
                yield {
                    "apex": apex,
                    "rest": sorted(node_ids[node] for node in _iter_set_bits(clique)),
                }
            continue
        pivot_neighbors = max(
            (candidates & adjacency[p] for p in _iter_set_bits(candidates | excluded)),
            key=int.bit_count,
        )
        for node in _iter_set_bits(candidates & ~pivot_neighbors):
            stack.append(
                (
                    clique | 1 << node,
                    candidates & adjacency[node],
                    excluded & adjacency[node],
                )
            )
            candidates, excluded = candidates ^ 1 << node, excluded | 1 << node
    for split in range(min(SPLITS_PER_SEARCH, len(stack))):
        branches = chain.from_iterable(stack[split::SPLITS_PER_SEARCH])
        yield {
            "apex": apex,
            "rim": node_ids,
            "near": _pack_bitsets(adjacency),
            "branches": _pack_bitsets(branches),
        }


def _pack_bitsets(bitsets: Iterable[int]) -> list[bytes]:
    return [bits.to_bytes((bits.bit_length() + 7) // 8) for bits in bitsets]


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (highest := bits.bit_length() - 1)
        bits ^= 1 << highest


def local_stars(
    batches: Iterable[pa.RecordBatch], salt: int, max_links: int
) -> Iterator[pa.RecordBatch]:
    """Contract ``src, dst`` edges into ``id, root`` stars with the same connectivity.

    Processes a partition in chunks of about ``max_links`` edges.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= max_links:
            yield _contract_to_stars(pa.Table.from_batches(buffer), salt)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _contract_to_stars(pa.Table.from_batches(buffer), salt)


def _contract_to_stars(edges: pa.Table, salt: int) -> pa.RecordBatch:
    """Root each component at its node with the smallest salted hash, consistently across tasks."""
    codes, ids = pd.factorize(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    )
    order = np.argsort(pd.util.hash_array(pd.util.hash_array(ids) ^ np.uint64(salt)))
    ids = ids[order]
    endpoints = np.argsort(order)[codes].reshape(2, -1)
    parent = np.arange(len(ids))
    # Union-find: link each root to its smallest neighbour, compress paths, drop intra-tree edges.
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"id": ids, "root": ids[parent]})


def count_ego_circles(ego_ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> dict:
    """Summarise the connected components of each ego network, given all of its edges.

    Returns the ego ``id``, component count (``circles``), node count (``members``) and size of
    the ``largest`` component.
    """
    stars = (
        _contract_to_stars(pa.table({"src": src, "dst": dst}), salt=0)
        .to_pandas()
        .set_index("id")
    )
    ego_by_root = pd.Series(ego_ids).groupby(stars["root"].loc[src].to_numpy()).first()
    stats = (
        stars["root"].value_counts().groupby(ego_by_root).agg(["count", "sum", "max"])
    )
    return dict(
        zip(["id", "circles", "members", "largest"], stats.reset_index().to_numpy().T)
    )


def top_suggestion_candidates(adjacency: pa.Table, top_k: int) -> pa.Table:
    """Return ``src, dst, shared`` for non-neighbours that may rank in a block node's ``top_k``.

    Each input row has the ``friends`` of ``src``, their ``blocks`` and their hub bitmasks
    (``marks``). ``shared`` counts the adjacency lists that contain both nodes. A pair is always
    kept if its bitmasks cannot determine its common hubs exactly.
    """
    arrays = [
        adjacency[name].combine_chunks() for name in ("friends", "marks", "blocks")
    ]
    neighbors, neighbor_masks, blocks = (array.flatten().to_numpy() for array in arrays)
    codes, ids = pd.factorize(neighbors, sort=True)
    hub_masks = np.empty_like(ids)
    num_nodes = len(ids)
    hub_masks[codes] = neighbor_masks
    sizes = arrays[0].value_lengths().to_numpy().astype(np.int64)
    end_offsets = np.cumsum(sizes)
    row_nodes = pd.Index(ids).get_indexer(adjacency["src"].to_numpy())
    popcount = sum(np.arange(2**OWN_MARKS) >> bit & 1 for bit in range(OWN_MARKS))

    entries = np.flatnonzero(blocks == adjacency["block"][0].as_py())
    entries = entries[np.argsort(codes[entries])]
    local_nodes = codes[entries]
    rows = np.searchsorted(end_offsets, entries, side="right")
    # Expand all adjacency lists containing a given node in the same batch.
    pair_offsets = (np.cumsum(sizes[rows]) - sizes[rows])[
        np.searchsorted(local_nodes, local_nodes)
    ]
    split_points = np.flatnonzero(np.diff(pair_offsets // PAIRS_PER_BATCH)) + 1
    results = []
    for batch_nodes, batch_rows in zip(
        np.split(local_nodes, split_points), np.split(rows, split_points)
    ):
        row_sizes = sizes[batch_rows]
        indices = np.repeat(
            end_offsets[batch_rows] - np.cumsum(row_sizes), row_sizes
        ) + np.arange(row_sizes.sum())
        pair_keys, common_counts = np.unique(
            np.repeat(batch_nodes * num_nodes, row_sizes) + codes[indices],
            return_counts=True,
        )
        src, dst = np.divmod(pair_keys, num_nodes)
        edge_keys = (batch_nodes * num_nodes + row_nodes[batch_rows])[
            row_nodes[batch_rows] >= 0
        ]
        is_non_neighbor = (src != dst) & ~pd.Index(pair_keys).isin(edge_keys)
        ambiguous_bits, exact_bits = np.divmod(
            hub_masks[src] & hub_masks[dst], 2**OWN_MARKS
        )
        lower_bounds = common_counts + popcount[exact_bits]
        eligible = np.flatnonzero(is_non_neighbor & (lower_bounds >= 2))
        eligible = eligible[
            np.argsort(
                src[eligible] * (lower_bounds.max() + 1) - lower_bounds[eligible],
                kind="stable",
            )
        ]
        keep_mask = is_non_neighbor & (ambiguous_bits != 0)
        keep_mask[
            eligible[
                np.arange(len(eligible)) - np.searchsorted(src[eligible], src[eligible])
                < top_k
            ]
        ] = True
        results.append(
            (ids[src[keep_mask]], ids[dst[keep_mask]], common_counts[keep_mask])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["src", "dst", "shared"]
    )


def peel_block(cells: pa.Table) -> pa.Table:
    """Peel one block's items, which all start at the same ``level``, and return their new levels.

    Each row represents ``copies`` cells. It lists their members in this block and the ``cap``,
    the highest level that their other members support.
    """
    start_level = cells["level"][0].as_py()
    member_columns = [
        cells[name] for name in cells.column_names if name.startswith("member")
    ]
    encoded = pa.concat_arrays(
        [column.combine_chunks() for column in member_columns]
    ).dictionary_encode()
    items = encoded.dictionary
    members = (
        encoded.indices.fill_null(len(items))
        .to_numpy()
        .reshape(len(member_columns), -1)
    )
    levels = _peel(
        members,
        cells["cap"].to_numpy(),
        cells["copies"].to_numpy(),
        len(items),
        start_level,
    )
    return pa.table(
        {"item": items, "level": levels, "previous": np.full(len(items), start_level)}
    )


def _peel(
    members: np.ndarray,
    caps: np.ndarray,
    weights: np.ndarray,
    num_items: int,
    start_level: int,
) -> np.ndarray:
    """Return each item's level after peeling.

    ``members`` has one column of item indices per cell, with ``num_items`` as the null sentinel.
    """
    width = len(members)
    flat_members = members.ravel()
    support = np.zeros(num_items + 1, dtype=np.int64)
    np.add.at(support, flat_members, np.tile(weights, width))
    # CSR index: item i's cells are the counts[i] entries of cells_by_item before end_offsets[i].
    counts = np.bincount(flat_members, minlength=num_items + 1)
    end_offsets = np.cumsum(counts)
    cells_by_item = np.argsort(flat_members) % len(caps)

    levels = np.full(num_items, start_level)
    item_active = np.arange(num_items + 1) < num_items
    cell_active = np.ones(len(caps), dtype=bool)
    while (
        k := min(
            support[item_active].min(initial=start_level),
            caps[cell_active].min(initial=start_level),
        )
    ) < start_level:
        removed_cells = np.flatnonzero(cell_active & (caps <= k))
        candidates = np.flatnonzero(item_active)
        # Cascade at k: removed cells lower their members' support; peeled items remove their cells.
        while removed_cells.size or candidates.size:
            cell_active[removed_cells] = False
            affected_items = members[:, removed_cells].ravel()
            np.subtract.at(
                support, affected_items, np.tile(weights[removed_cells], width)
            )
            candidates = np.concatenate([candidates, affected_items])
            peeled_items = np.unique(
                candidates[item_active[candidates] & (support[candidates] <= k)]
            )
            item_active[peeled_items], levels[peeled_items] = False, k
            sizes = counts[peeled_items]
            indices = np.repeat(
                end_offsets[peeled_items] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            incident_cells = cells_by_item[indices]
            removed_cells = np.unique(incident_cells[cell_active[incident_cells]])
            candidates = peeled_items[:0]
    return levels
