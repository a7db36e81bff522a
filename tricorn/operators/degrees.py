"""Node degrees and degree ordering computed on raw edge rows.

Only rows with a null id are dropped. Duplicates, self-loops and one-way edges all count, and a
node's degree is the number of rows in which it is ``src``. Use ``Graph`` for the cleaned view.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tricorn.functions.pairs import IS_FORWARD
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import hot_keys, lookup
from tricorn.plans.storage import materialize


def drop_null_endpoints(raw_edges: DataFrame) -> DataFrame:
    """Return ``src, dst`` for rows where both ids are non-null."""
    return raw_edges.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst")


def node_degrees(raw_edges: DataFrame) -> DataFrame:
    """Return ``id, degree`` for every id that occurs as ``src``."""
    return aggregate(
        drop_null_endpoints(raw_edges).selectExpr("src AS id"),
        ["id"],
        degree="count(*)",
    )


def edges_with_degrees(raw_edges: DataFrame) -> DataFrame:
    """Return ``src, src_degree, dst, dst_degree`` for each row whose ``dst`` is also a source."""
    degrees = materialize(node_degrees(raw_edges))
    edges = joined = drop_null_endpoints(raw_edges)
    for endpoint in ("src", "dst"):
        joined = lookup(
            joined,
            degrees.keyed_as("id", endpoint),
            endpoint,
            hot=partial(hot_keys, edges, endpoint),
        )
    return joined.select("src", "src_degree", "dst", "dst_degree")


def tag_edges(raw_edges: DataFrame) -> DataFrame:
    """Add endpoint degrees and an ``is_forward`` flag for edges that follow the degree order."""
    return edges_with_degrees(raw_edges).selectExpr("*", f"{IS_FORWARD} AS is_forward")


def orient_edges(raw_edges: DataFrame) -> DataFrame:
    """Keep the edges that follow the degree order, forming a DAG. No edges are reversed."""
    return edges_with_degrees(raw_edges).where(IS_FORWARD)


def higher_neighbors(raw_edges: DataFrame, min_size: int = 2) -> DataFrame:
    """Return ``apex, apex_degree, neighbors`` for nodes with at least ``min_size`` forward edges.

    ``neighbors`` is in degree order and has one entry per edge row. Duplicates are shuffled as a
    count and only expanded in the final array.
    """
    edge_counts = aggregate(
        orient_edges(raw_edges),
        ["src", "src_degree", "dst_degree", "dst"],
        copies="count(*)",
    )
    adjacency = aggregate(
        edge_counts,
        ["src", "src_degree"],
        entries="sort_array(collect_list(struct(dst_degree, dst, copies)))",
        length="sum(copies)",
    )
    return adjacency.where(f"length >= {min_size}").selectExpr(
        "src AS apex",
        "src_degree AS apex_degree",
        "flatten(transform(entries, e -> array_repeat(e.dst, int(e.copies)))) AS neighbors",
    )
