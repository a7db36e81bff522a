"""Clique counting and enumeration beyond triangles.

Cliques are extended in ascending degree order. A clique's *candidates* are the nodes that rank
above and are adjacent to all its members, so they are always a subset of one adjacency list.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tricorn.functions.numbers import safe_divide, uniform
from tricorn.functions.pairs import slice_after
from tricorn.graph import Graph
from tricorn.operators.kernels import SEARCH_SCHEMA, resume_searches, search_rims
from tricorn.operators.sampling import CONFIDENCE_Z
from tricorn.operators.triangles import CLOSERS, triangle_candidates, triangles
from tricorn.plans.rows import aggregate, union_by_name, pad_groups
from tricorn.plans.skew import lookup, task_count
from tricorn.plans.storage import MaterializedTable, materialize

# Assumed relative variance of a candidate list's clique count around its expected value.
VARIANCE_PER_STEP = 8
STEPS_PER_SEARCH = 200_000


def clique_census(graph: Graph, k: int = 6) -> DataFrame:
    """Return ``clique_size, cliques`` with exact clique counts for sizes 3 to ``k``."""
    counts = _count_cliques_by_size(
        graph, range(3, k + 1), lambda level, num_remaining: level.df
    )
    return counts.selectExpr("clique_size", "CAST(cliques AS BIGINT) AS cliques")


def approx_clique_census(
    graph: Graph,
    smallest: int = 4,
    largest: int = 8,
    error: float = 0.15,
    seed: int = 0,
) -> DataFrame:
    """Return unbiased ``clique_size, estimate`` rows from a bounded sample of partial cliques.

    Triangles are counted exactly. Before each further step, candidate lists are importance-sampled
    for each remaining size, in proportion to their expected number of cliques of that size, and
    weighted by inverse probability. The sample size is derived from the allowed relative ``error``.
    """
    sample_size = math.ceil(
        VARIANCE_PER_STEP * (largest - 3) * (CONFIDENCE_Z / error) ** 2
    )

    def build_expected_count_expr(subset_size: int) -> str:
        """Build SQL for the number of ordered candidate subsets times their clique probability."""
        permutations_expr = " * ".join(
            f"(size(candidates) - {i})" for i in range(subset_size)
        )
        return f"double(ways) * {permutations_expr} * pow(density, {math.comb(subset_size, 2)})"

    def sample_level(level: MaterializedTable, num_remaining: int) -> DataFrame:
        expected_count_exprs = [
            build_expected_count_expr(subset_size)
            for subset_size in range(2, num_remaining + 1)
        ]
        totals = level.df.selectExpr(
            *(f"sum({expr})" for expr in expected_count_exprs)
        ).first()
        # Round the totals so floating-point summation order cannot change the sample.
        share_exprs = [
            f"{expr} / {total or 1:.3e}"
            for expr, total in zip(expected_count_exprs, totals)
        ]
        probability_expr = (
            f"least(1D, {sample_size} * greatest(1e-18, {', '.join(share_exprs)}))"
        )
        weighted = level.df.selectExpr("*", f"floor(1 / {probability_expr}) AS odds")
        sampled = weighted.where(
            f"{uniform(seed, 'candidates', str(num_remaining))} * odds < 1"
        )
        return sampled.selectExpr("candidates", "ways * odds AS ways")

    counts = _count_cliques_by_size(graph, range(smallest, largest + 1), sample_level)
    return counts.selectExpr("clique_size", "double(cliques) AS estimate")


def triangle_extensions(graph: Graph) -> DataFrame:
    """Return edges ``apex, v`` with the ``candidates`` that extend them to triangles."""
    return triangle_candidates(graph).selectExpr(
        "apex", "v", f"{CLOSERS} AS candidates"
    )


def four_clique_extensions(
    graph: Graph, extensions: DataFrame | None = None
) -> DataFrame:
    """Return triangles ``apex, v, w`` with the ``candidates`` that extend them to 4-cliques.

    Pass an existing ``triangle_extensions`` result as ``extensions`` to avoid recomputing it.
    """
    return _extend_cliques(
        graph, triangle_extensions(graph) if extensions is None else extensions, "w"
    ).drop("tried")


def four_cliques_by_node(graph: Graph) -> DataFrame:
    """Return triangle count, 4-clique count and higher-order clustering per node in a triangle."""
    clique_members = (
        four_clique_extensions(graph)
        .where("size(candidates) > 0")
        .selectExpr(
            "size(candidates) AS n",
            "posexplode(concat(array(apex, v, w), candidates)) AS (at, id)",
        )
    )
    counts = aggregate(
        union_by_name(
            graph.nodes.df,
            triangles(graph).selectExpr(
                "explode(array(apex, v, w)) AS id", "1 AS corner"
            ),
            clique_members.selectExpr("id", "IF(at < 3, n, 1) AS cliques"),
        ),
        ["id"],
        degree="max(degree)",
        triangles="count(corner)",
        four_cliques="coalesce(sum(cliques), 0)",
    )
    clustering_expr = safe_divide("3 * four_cliques", "double(degree - 2) * triangles")
    return counts.where("triangles > 0").selectExpr(
        "*", f"{clustering_expr} AS higher_clustering"
    )


def maximal_cliques(
    graph: Graph, steps_per_search: int = STEPS_PER_SEARCH
) -> DataFrame:
    """Return ``members, clique_size`` for each maximal clique with at least three nodes.

    Each apex searches only the subgraph induced by its adjacency list, whose length is bounded by
    the degree ordering. This finds the cliques that no *higher* node can extend. If a lower node
    extends one, the highest such node reports it as the ``rest`` of one of its own cliques.
    Filtering those out avoids searching lower neighbours, which is too expensive for hubs.

    A search still unfinished after ``steps_per_search`` branches redistributes its pending
    branches across tasks, repeating until none remain. This limit does not affect the result.
    """
    if steps_per_search < 1:
        raise ValueError("A search takes at least one step.")
    # Use one row per higher neighbour so that no row is larger than an adjacency list.
    neighborhoods = triangle_candidates(graph).selectExpr(
        "apex", "v", f"explode(array({CLOSERS})) AS closers"
    )
    neighborhoods = neighborhoods.where("size(closers) > 0").repartition(
        graph.tasks(rows_per_edge=8), "apex"
    )
    local_cliques = _neighborhood_cliques(
        neighborhoods.sortWithinPartitions("apex", "v"), steps_per_search
    )
    flagged_cliques = local_cliques.selectExpr(
        "stack(2, sort_array(array_append(rest, apex)), true, rest, false) AS (members, maximal)"
    ).where("size(members) >= 3")
    distinct_cliques = aggregate(
        flagged_cliques, ["members"], maximal="bool_and(maximal)"
    )
    return distinct_cliques.where("maximal").selectExpr(
        "members", "size(members) AS clique_size"
    )


def _neighborhood_cliques(neighborhoods: DataFrame, steps: int) -> DataFrame:
    """Return ``apex, rest`` for each maximal clique among each apex's higher neighbours."""
    pending = neighborhoods
    kernel = search_rims
    clique_dfs = []
    schema = from_arrow_schema(SEARCH_SCHEMA)
    while True:
        search_output = pending.mapInArrow(partial(kernel, steps=steps), schema)
        results = materialize(search_output, shares="count(rim)")
        clique_dfs.append(results.df.where("rest IS NOT NULL").select("apex", "rest"))
        if not results.stats["shares"]:
            return union_by_name(*clique_dfs)
        num_partitions = task_count(
            neighborhoods.sparkSession, steps * results.stats["shares"]
        )
        pending = results.df.where("rim IS NOT NULL").repartition(
            num_partitions, "apex", "branches"
        )
        kernel = resume_searches


def _extend_cliques(graph: Graph, cliques: DataFrame, member_col: str) -> DataFrame:
    """Add each candidate except the last as ``member_col``, and filter the remaining candidates.

    ``tried`` is the number of candidates tested for adjacency to the new member.
    """
    passthrough_cols = [column for column in cliques.columns if column != "candidates"]
    branch_nodes_expr = "slice(candidates, 1, greatest(size(candidates) - 1, 0))"
    branches = cliques.selectExpr(
        "*", f"posexplode({branch_nodes_expr}) AS (i, {member_col})"
    ).selectExpr(
        *passthrough_cols, member_col, f"{slice_after('candidates', 'i')} AS rest"
    )
    adjacency = graph.adjacency.select(f"id AS {member_col}", "higher")
    return lookup(branches, adjacency, member_col).selectExpr(
        *passthrough_cols,
        member_col,
        "array_intersect(rest, higher) AS candidates",
        "size(rest) AS tried",
    )


def _count_cliques_by_size(
    graph: Graph,
    sizes: range,
    select_frontier: Callable[[MaterializedTable, int], DataFrame],
) -> DataFrame:
    """Count cliques of each size, extending them one node at a time.

    A clique's extensions depend only on its candidates. Cliques with identical candidates are
    therefore merged into one row with a multiplicity, ``ways``, which avoids enumerating every
    subset of a large clique. ``select_frontier`` selects the rows to extend next, given how many
    more members they need to reach the largest size.
    """
    if not sizes or sizes[0] < 3:
        raise ValueError("Clique sizes start at 3.")
    initial_count_expr = "CAST(1 AS DECIMAL(38, 0)) AS ways"
    frontier = graph.adjacency.df.selectExpr("higher AS candidates", initial_count_expr)
    counts = []
    for size in range(3, sizes[-1] + 1):
        extended = _extend_cliques(
            graph, frontier.select("candidates", "ways"), "member"
        )
        if size < sizes[-1]:
            # A single candidate counts once and cannot branch, so a placeholder can replace its id.
            normalized = extended.selectExpr(
                "IF(size(candidates) = 1, array(0L), candidates) AS candidates",
                "ways",
                "size(candidates) / tried AS density",
            )
            merged = aggregate(
                normalized, ["candidates"], ways="sum(ways)", density="max(density)"
            )
            level = materialize(merged)
            extended = level.df
            frontier = select_frontier(level, sizes[-1] - size + 1)
        counts.append(
            extended.selectExpr(
                f"{size} AS clique_size", "ways * size(candidates) AS n"
            )
        )
    requested_counts = pad_groups(
        union_by_name(*counts[sizes[0] - 3 :]), "clique_size", sizes
    )
    return aggregate(requested_counts, ["clique_size"], cliques="coalesce(sum(n), 0)")
