"""Validate raw edge rows and normalize them into a simple undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricorn.functions.pairs import ordered_pair
from tricorn.plans.rows import aggregate


def deduplicate_edges(
    raw_edges: DataFrame, src: str = "src", dst: str = "dst", tasks: int | None = None
) -> DataFrame:
    """Return distinct undirected edges as ``src < dst``, dropping null ids and self-loops.

    If ``tasks`` is set, deduplicate across that many partitions regardless of input partitioning.
    """
    typed_edges = raw_edges.selectExpr(
        f"CAST(`{src}` AS BIGINT) AS src", f"CAST(`{dst}` AS BIGINT) AS dst"
    )
    pairs = typed_edges.where("src != dst").selectExpr(*ordered_pair())
    return (pairs.repartition(tasks, "src", "dst") if tasks else pairs).distinct()


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each row plus a copy with ``src`` and ``dst`` swapped, in a single pass."""
    attribute_cols = [
        column for column in edges.columns if column not in ("src", "dst")
    ]
    return edges.selectExpr("*", "explode(array(false, true)) AS _swap").selectExpr(
        "IF(_swap, dst, src) AS src", "IF(_swap, src, dst) AS dst", *attribute_cols
    )


def to_undirected(
    raw_edges: DataFrame, src: str = "src", dst: str = "dst", tasks: int | None = None
) -> DataFrame:
    """Normalize raw edges to ``src, dst`` with each edge exactly once in each direction."""
    return add_reverse_edges(deduplicate_edges(raw_edges, src, dst, tasks))


def audit_edges(raw_edges: DataFrame) -> DataFrame:
    """Return one row of data quality metrics comparing the input to a clean symmetric edge list."""
    flagged_edges = raw_edges.selectExpr(
        *ordered_pair(),
        "src IS NULL OR dst IS NULL AS has_null",
        "src = dst AS is_loop",
        "src < dst AS ascends",
        "src > dst AS descends",
    )
    pair_stats = aggregate(
        flagged_edges,
        ["src", "dst"],
        nulls="count_if(has_null)",
        loops="count_if(is_loop)",
        up="count_if(ascends)",
        down="count_if(descends)",
    )
    # Attribute pair counts to the lower endpoint so one scan yields both pair and node metrics.
    endpoints = pair_stats.selectExpr(
        "*", "explode(array(true, false)) AS is_low"
    ).selectExpr(
        "*", "IF(is_low, src, dst) AS id", "int(up > 0) + int(down > 0) AS directions"
    )
    node_stats = aggregate(
        endpoints,
        ["id"],
        nulls="sum(IF(is_low, nulls, 0))",
        loops="sum(IF(is_low, loops, 0))",
        one_way="count_if(is_low AND directions = 1)",
        two_way="count_if(is_low AND directions = 2)",
        sent="sum(IF(is_low, up, down))",
        received="sum(IF(is_low, down, up))",
    )
    totals = aggregate(
        node_stats,
        [],
        total_rows="sum(nulls + loops + sent)",
        null_rows="sum(nulls)",
        self_loop_rows="sum(loops)",
        repeated_rows="sum(sent - one_way - 2 * two_way)",
        one_way_edges="sum(one_way)",
        two_way_edges="sum(two_way)",
        target_only_nodes="count_if(sent = 0 AND received > 0)",
    )
    return totals.fillna(0).selectExpr(
        "*",
        "null_rows + self_loop_rows + repeated_rows + one_way_edges = 0 AS is_clean",
    )
