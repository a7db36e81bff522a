"""Exact top-k maximum inner product search using M-trees (Ciaccia, Patella and Zezula, 1997).

Vectors are hash-partitioned by id into shards of bounded size, with one tree per shard. The index
is a DataFrame with one row per page. Blocks of queries run a best-first search on each shard, and
the per-shard results are merged.

The inner product is not a metric, so each vector x is augmented with a coordinate that puts it on
a sphere whose squared radius S is the shard's maximum squared norm. A query q is augmented with 0.
Their squared distance is then |q|^2 + S - 2 * dot(q, x), so the nearest neighbors are the vectors
with the highest inner products.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tricorn.plans.rows import aggregate
from tricorn.plans.skew import top_n_per_group, salt_bucket_count
from tricorn.plans.storage import materialize

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
LEAF_ENTRIES = 256
FAN_OUT = 16
# Pruning bounds are widened by this fraction of the norms to absorb floating-point error.
PRUNING_TOLERANCE = 1e-5

PAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "page": pa.int32(),
        "sphere": pa.float64(),
        "is_leaf": pa.bool_(),
        "targets": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)


class Page(NamedTuple):
    """An M-tree node. ``targets`` holds vector ids in a leaf and child page ids otherwise.

    An entry's subtree lies within the covering radius of the entry's vector. Its parent distance
    is the distance to the vector of the routing entry that points to this page.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors with a
    scaled norm of at least 2**31, whose scores could overflow 64 bits. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored.
    """
    scaled = embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {scale} * double(x)) AS v"
    )
    # A null, NaN or infinite component propagates to the sum and fails this check.
    in_range = f"aggregate(v, 0D, (total, x) -> total + x * x) < {2**62}D"
    valid = scaled.where(f"vec_id IS NOT NULL AND {in_range}")
    return aggregate(valid, ["vec_id"], vector="min(transform(v, x -> floor(x)))")


def build_index(
    vectors: DataFrame,
    shard_vectors: int = SHARD_VECTORS,
    leaf_entries: int = LEAF_ENTRIES,
) -> DataFrame:
    """Build the M-tree pages for the output of ``quantize``. Page 0 is the root of each shard."""
    num_shards = max(math.ceil(vectors.count() / shard_vectors), 1)
    sharded = vectors.selectExpr(
        "vec_id", "vector", f"pmod(xxhash64(vec_id), {num_shards}) AS shard"
    )
    by_shard = sharded.repartition(2 * num_shards, "shard").groupBy("shard")
    schema = from_arrow_schema(PAGE_SCHEMA)
    return by_shard.applyInArrow(lambda shard: _bulk_load(leaf_entries, shard), schema)


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` inner products of each query.

    ``queries`` is the output of ``quantize``. A query's own id is excluded, ties are broken by the
    smaller id, and all candidates are returned if there are fewer than ``k``. Shorter vectors are
    zero-padded. The result is empty if there are no queries or no vectors.
    """
    pages = materialize(index, last_shard="coalesce(max(shard), 0)")
    query_table = materialize(queries.select("vec_id", "vector"))
    num_shards = pages.stats["last_shard"] + 1
    num_blocks = max(math.ceil(query_table.rows / block_queries), 1)
    trees = pages.df.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    probes = query_table.df.selectExpr(
        "*",
        f"explode(sequence(0L, {num_shards - 1})) AS shard",
        f"pmod(xxhash64(vec_id, 1), {num_blocks}) AS block",
    )
    group_keys = ["shard", "block"]
    # Fix the partition count, since AQE would coalesce these small but compute-heavy partitions.
    num_partitions = min(
        4 * num_shards * num_blocks, salt_bucket_count(index.sparkSession)
    )
    trees, probes = (
        side.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for side in (trees, probes)
    )
    candidates = trees.cogroup(probes).applyInArrow(
        lambda tree, block: _search_block(k, tree, block),
        "query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    top_k = top_n_per_group(candidates, "query_id", "score DESC, vec_id", k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _bulk_load(leaf_entries: int, shard: pa.Table) -> pa.Table:
    """Build a shard's tree top-down, assigning each vector to the nearest of a few pivots."""
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_padded_matrix(shard["vector"])
    sq_norms = (vectors * vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    rng, pages = np.random.default_rng(0), []
    # Breadth-first queue, extended during iteration. A node's index is its page id.
    nodes = [(np.arange(len(ids)), None)]
    for members, parent in nodes:
        if is_leaf := len(members) <= leaf_entries:
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
        else:
            children = _split(
                points, members, math.ceil(len(members) / leaf_entries), rng
            )
            entries = [pivot for _, pivot in children]
            targets = np.arange(len(nodes), len(nodes) + len(children))
            radii = np.array([_distances(points, *child).max() for child in children])
            nodes += children
        parent_distances = (
            np.zeros(len(radii))
            if parent is None
            else _distances(points, entries, parent)
        )
        pages.append(
            Page(is_leaf, targets, vectors[entries].ravel(), radii, parent_distances)
        )
    shard_fields = {"shard": shard["shard"][0].as_py(), "sphere": float(sq_norms.max())}
    records = [
        {**shard_fields, "page": page_id, **page._asdict()}
        for page_id, page in enumerate(pages)
    ]
    return pa.Table.from_pylist(records, PAGE_SCHEMA)


def _split(
    points: np.ndarray, members: np.ndarray, target_parts: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, int]]:
    """Partition the members into at least two parts, each paired with its pivot."""
    pivots = rng.choice(members, min(target_parts, FAN_OUT), replace=False)
    # On a sphere, the nearest point is the one with the highest inner product.
    nearest = (points[members] @ points[pivots].T).argmax(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(members):
        # Duplicate vectors cannot be separated by distance; split evenly to keep the tree shallow.
        return [(part, part[0]) for part in np.array_split(members, len(pivots))]
    return [(members[nearest == i], pivots[i]) for i in np.unique(nearest)]


def _distances(points: np.ndarray, indices: np.ndarray, pivot: int) -> np.ndarray:
    return np.linalg.norm(points[indices] - points[pivot], axis=1)


def _search_block(k: int, tree: pa.Table, queries: pa.Table) -> pa.Table:
    results = []
    if tree.num_rows and queries.num_rows:
        page_rows = (
            tree.sort_by("page")
            .select(Page._fields)
            .to_pandas()
            .itertuples(index=False)
        )
        flat_pages = [Page(*row) for row in page_rows]
        dim = len(flat_pages[0].vectors) // len(flat_pages[0].targets)
        pages = [
            p._replace(vectors=p.vectors.reshape(len(p.targets), dim))
            for p in flat_pages
        ]
        max_sq_norm = tree["sphere"][0].as_py()
        vectors = _to_padded_matrix(queries["vector"], dim)[:, :dim]
        for query_id, query in zip(queries["vec_id"].to_pylist(), vectors):
            top_k = best_first_search(pages, max_sq_norm, query, query_id, k)
            results += [(query_id, -negated_id, score) for score, negated_id in top_k]
    columns = np.array(results, dtype=np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def best_first_search(
    pages: list[Page], max_sq_norm: float, query: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` ``(score, -vec_id)`` pairs in one tree, excluding ``query_id``."""
    sq_norm_sum = float(query @ query) + max_sq_norm
    tolerance = PRUNING_TOLERANCE * math.sqrt(sq_norm_sum)
    top_k: list[tuple[int, int]] = []
    search_radius = math.inf
    min_score = np.iinfo(np.int64).min
    # Min-heap of unvisited pages: (subtree distance lower bound, distance to pivot, page id).
    frontier = [(0.0, 0.0, 0)]
    while frontier and frontier[0][0] <= search_radius:
        _, pivot_distance, page_id = heapq.heappop(frontier)
        page = pages[page_id]
        # Prune with the triangle inequality on stored distances before computing inner products.
        in_range = (
            abs(pivot_distance - page.parent_distances) - page.radii <= search_radius
        )
        scores, targets = page.vectors[in_range] @ query, page.targets[in_range]
        if not page.is_leaf:
            distances = np.sqrt(np.maximum(sq_norm_sum - 2.0 * scores, 0))
            lower_bounds = distances - page.radii[in_range]
            for child in zip(
                lower_bounds.tolist(), distances.tolist(), targets.tolist()
            ):
                heapq.heappush(frontier, child)
        elif (is_candidate := (scores >= min_score) & (targets != query_id)).any():
            candidates = zip(
                scores[is_candidate].tolist(),
                (-target for target in targets[is_candidate].tolist()),
            )
            top_k = heapq.nlargest(k, [*top_k, *candidates])
            if len(top_k) == k:
                min_score = top_k[-1][0]
                search_radius = (
                    math.sqrt(max(sq_norm_sum - 2.0 * min_score, 0)) + tolerance
                )
    return top_k


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors as the rows of a zero-padded matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
