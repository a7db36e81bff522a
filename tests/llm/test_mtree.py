"""Test M-tree search against brute-force top-k inner product search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows
from tests.llm.corpus import with_conflicting_columns
from tricorn.llm import mtree


def brute_force_top_k(embeddings: list[tuple], k: int) -> list[tuple]:
    vectors = {
        i: [math.floor(256 * x) for x in v]
        for i, v in embeddings
        if i is not None
        and v is not None
        and all(x is not None and abs(x) < 1e20 for x in v)
    }
    results = []
    for query_id in (i for i in vectors if i % 5 == 0):
        scores = [
            (-math.sumprod(*_truncate_to_common_length(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def _truncate_to_common_length(left: list, right: list) -> tuple[list, list]:
    return left[: len(right)], right[: len(left)]


def run_search(spark, embeddings: list[tuple], k: int) -> list[tuple]:
    embeddings_df = spark.createDataFrame(
        embeddings, "vec_id LONG, embedding ARRAY<DOUBLE>"
    )
    vectors_df = mtree.quantize(
        with_conflicting_columns(embeddings_df, "v", "vector", "shard")
    )
    index = mtree.build_index(vectors_df, shard_vectors=300, leaf_entries=4)
    return rows(
        mtree.search(index, vectors_df.where("vec_id % 5 = 0"), k, block_queries=70)
    )


def test_search_is_exact_with_ties_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    continuous = rng.normal(size=(400, 6)) * rng.uniform(0.1, 3, (400, 1))
    discrete = rng.integers(-1, 2, (200, 6)).astype(float)
    regular_vectors = [
        *continuous.tolist(),
        *discrete.tolist(),
        *[[9.0, 9.0, 0.0, 0.0, 0.0, 0.0]] * 300,
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0],
        [1.0] * 9,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    embeddings = [
        *enumerate(regular_vectors, -100),
        *((1000 + 5 * i, v) for i, v in enumerate(edge_cases)),
    ]
    embeddings += [
        embeddings[0],
        (None, [1.0]),
        (2000, [3e6, -3e6]),
        (2005, [3e6, -3e6 + 0.01]),
    ]
    assert run_search(spark, embeddings, 5) == brute_force_top_k(embeddings, 5)


@pytest.mark.parametrize(
    "embeddings", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (5, [])]]
)
def test_search_with_fewer_than_k_candidates(spark, embeddings):
    assert run_search(spark, embeddings, 5) == brute_force_top_k(embeddings, 5)


def test_bounds_prune_most_dot_products_on_clustered_vectors():
    class CountingArray(np.ndarray):
        products = 0

        def __matmul__(self, query):
            CountingArray.products += len(self)
            return np.asarray(self) @ query

    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(50, 8)), 100, axis=0) + rng.normal(
        0, 0.05, (5_000, 8)
    )
    vectors = (4096 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    shard = pa.table(
        {"vec_id": range(5_000), "vector": list(vectors), "shard": [0] * 5_000}
    )
    tree = mtree._bulk_load(32, shard).to_pandas()
    pages = [
        mtree.Page(*row)
        for row in tree[list(mtree.Page._fields)].itertuples(index=False)
    ]
    pages = [
        page._replace(vectors=page.vectors.reshape(-1, 8).view(CountingArray))
        for page in pages
    ]
    for query in vectors[::100]:
        top_k = mtree.best_first_search(pages, tree.sphere[0], query, -1, 5)
        assert [score for score, _ in top_k] == sorted(vectors @ query, reverse=True)[
            :5
        ]
    assert CountingArray.products < 0.1 * 50 * 5_000
