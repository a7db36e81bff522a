"""Triangles in an item co-occurrence graph, such as parts that appear in the same order.

The input has the columns ``basket`` and ``item``. Rows with nulls are ignored and duplicate
rows count once. A basket is *large* if it has more than ``block_items`` items. Items that
belong to the same set of large baskets form an equivalence *class*; pairs within large baskets
are generated per class rather than per item.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import pair_count
from tricorn.functions.pairs import EDGE_COLUMNS, ordered_pair, ordered_triple
from tricorn.graph import Graph
from tricorn.operators.cleaning import add_reverse_edges
from tricorn.operators.counting import count_edges_and_triangles
from tricorn.operators.neighbors import common_neighbors, find_incident_triangles
from tricorn.operators.triangles import (
    join_node_attributes,
    labelled_triangles,
    triangles,
)
from tricorn.plans.rows import aggregate, explode_pairs, union_by_name
from tricorn.plans.skew import top_n_per_group, lookup, skew_inner_join, task_count
from tricorn.plans.storage import MaterializedTable, materialize

BLOCK_ITEMS = 500


def pair_weights(basket_items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Return ``src, dst, weight``, where ``weight`` counts the baskets containing both items."""
    basket_items = basket_items.dropna()
    pairs = _basket_pairs(basket_items, _large_baskets(basket_items, block_items))
    return aggregate(pairs, EDGE_COLUMNS, weight="count(*)")


def cooccurrence_totals(
    basket_items: DataFrame, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return one row counting the co-occurrence graph's ``nodes``, ``edges`` and ``triangles``.

    Each basket is a clique, so triangles with an edge in a large basket are counted
    combinatorially instead of being enumerated.
    """
    basket_items = basket_items.dropna()
    large_baskets = _large_baskets(basket_items, block_items)
    if large_baskets.rows:
        memberships = _large_basket_items(basket_items, large_baskets)
        small_weights = _with_large_weight(
            _small_basket_weights(basket_items, large_baskets), memberships
        )
        graph = Graph(small_weights.where("large_weight = 0").select("src", "dst"))
        partial_counts = [
            graph.lookup(graph.nodes.df, memberships, "id", "left_anti").selectExpr(
                "1L AS nodes"
            ),
            *_large_basket_totals(graph, memberships, block_items),
        ]
    else:
        graph = Graph(_basket_pairs(basket_items).distinct())
        partial_counts = [graph.nodes.df.selectExpr("1L AS nodes")]
    counts = union_by_name(
        count_edges_and_triangles(graph.edges.df, graph), *partial_counts
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("nodes", "edges", "triangles")
    }
    return aggregate(counts, [], **sum_exprs)


def strongest_triangles(
    basket_items: DataFrame, top: int = 100, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the ``top`` triangles ``a < b < c`` by ``min_weight``, ``total_weight``, then ids.

    An edge's weight is the number of baskets containing both items. ``place`` is the 1-based rank.
    """
    sort_order = [F.desc("min_weight"), F.desc("total_weight"), "a", "b", "c"]
    for candidates in _iter_candidate_triangles(
        basket_items.dropna(), top, block_items
    ):
        scored = candidates.selectExpr(
            *ordered_triple("apex", "v", "w"),
            "least(apex_v, apex_w, v_w) AS min_weight",
            "apex_v + apex_w + v_w AS total_weight",
        )
        top_triangles = materialize(scored.orderBy(*sort_order).limit(top))
        if top_triangles.rows == top:
            break
    rank_expr = "row_number() OVER (ORDER BY min_weight DESC, total_weight DESC, a, b, c) AS place"
    return top_triangles.df.selectExpr(rank_expr, "*")


def _large_basket_totals(
    small_basket_graph: Graph, memberships: MaterializedTable, block_items: int
) -> Iterator[DataFrame]:
    """Yield partial counts of the nodes, edges and triangles that involve a large basket.

    ``small_basket_graph`` contains the edges that occur only in small baskets.
    """
    item_counts = aggregate(memberships.df, ["baskets"], n="count(*)")
    classes = materialize(
        item_counts.withColumn("class", F.monotonically_increasing_id())
    )
    item_classes = materialize(
        lookup(memberships, classes, "baskets").select("id", "class")
    )
    basket_classes = classes.df.selectExpr(
        "explode(baskets) AS basket", "class AS item"
    )
    class_graph = Graph(
        _basket_pairs(
            basket_classes, _large_baskets(basket_classes, block_items)
        ).distinct()
    )
    class_sizes = classes.select("class AS id", "n")

    # All three edges in large baskets: the vertices span one, two or three classes.
    triple_count_expr = (
        f"CAST({pair_count('n')} AS DECIMAL(38, 0)) * (n - 2) div 3 AS triangles"
    )
    yield classes.df.selectExpr(
        "n AS nodes", f"{pair_count('n')} AS edges", triple_count_expr
    )
    yield class_graph.at_both_ends(class_graph.edges.df, class_sizes).selectExpr(
        "src_n * dst_n AS edges",
        f"{pair_count('src_n')} * dst_n + {pair_count('dst_n')} * src_n AS triangles",
    )
    yield join_node_attributes(triangles(class_graph), class_sizes).selectExpr(
        "apex_n * v_n * w_n AS triangles"
    )

    # Two edges in large baskets: their shared vertex is in a class adjacent to both other classes.
    endpoint_classes = small_basket_graph.at_both_ends(
        small_basket_graph.edges.df, item_classes
    )
    endpoint_classes = endpoint_classes.selectExpr(
        *ordered_pair("src_class", "dst_class")
    )
    class_pairs = materialize(
        aggregate(endpoint_classes, EDGE_COLUMNS, pairs="count(*)")
    )
    common_classes = lookup(
        common_neighbors(class_pairs, class_graph.edges.df, class_graph.nodes),
        class_pairs,
        EDGE_COLUMNS,
    )
    yield lookup(common_classes, class_sizes.select("id AS w", "n"), "w").selectExpr(
        "pairs * n AS triangles"
    )

    # One edge in a large basket: an item has two neighbours in the same class or adjacent classes.
    arcs = small_basket_graph.lookup(
        small_basket_graph.arcs(), item_classes.select("id AS dst", "class"), "dst"
    )
    neighbor_counts = materialize(aggregate(arcs, ["src", "class"], label="count(*)"))
    yield neighbor_counts.df.selectExpr(f"{pair_count('label')} AS triangles")
    # Give items negative ids so they cannot collide with class ids in the combined graph.
    items = neighbor_counts.df.select("src").distinct()
    surrogate_ids = materialize(
        items.withColumn("item", -1 - F.monotonically_increasing_id())
    )
    item_class_edges = lookup(neighbor_counts, surrogate_ids, "src").selectExpr(
        "item AS src", "class AS dst", "label"
    )
    combined_graph = Graph(
        item_class_edges.unionByName(
            class_graph.edges.df.selectExpr("*", "1L AS label")
        )
    )
    item_triangles = labelled_triangles(combined_graph).where("least(apex, v, w) < 0")
    yield item_triangles.selectExpr("apex_v * apex_w * v_w AS triangles")


def _candidate_edges(
    small_weights: MaterializedTable,
    memberships: MaterializedTable,
    top: int,
    least: int,
) -> DataFrame:
    """Return weighted edges covering the ``top`` triangles with all edge weights >= ``least``.

    An edge that occurs only in large baskets is needed in two cases. Either one endpoint has only
    such edges in the triangle, and must then be among the lowest ids of its class, or both
    endpoints share small baskets with the third vertex, and must be among its highest-weight
    neighbours in their classes.
    """
    eligible_items = memberships.where(f"size(baskets) >= {least}")
    arcs = lookup(
        add_reverse_edges(small_weights.df),
        eligible_items.select("id AS dst", "baskets"),
        "dst",
    )
    top_arcs = materialize(
        top_n_per_group(arcs, ["src", "baskets"], "label DESC, dst", top + 1)
    )
    top_neighbors = top_arcs.df.selectExpr("src", "dst AS other")
    closing_pairs = skew_inner_join(
        top_arcs.select("src", "dst AS one"), top_neighbors, "src"
    )

    lowest_id_items = top_n_per_group(
        eligible_items.df, "baskets", "id", top + 2
    ).select("id", "baskets")
    candidate_items = lowest_id_items.union(arcs.select("dst", "baskets")).distinct()
    lowest_id_baskets = materialize(
        lowest_id_items.selectExpr("id AS one", "explode(baskets) AS basket")
    )
    lowest_id_pairs = skew_inner_join(
        lowest_id_baskets,
        candidate_items.selectExpr("id AS other", "explode(baskets) AS basket"),
        "basket",
    )

    extra_pairs = (
        union_by_name(closing_pairs, lowest_id_pairs)
        .where("one != other")
        .selectExpr(*ordered_pair("one", "other"))
    )
    pairs = aggregate(
        union_by_name(small_weights.df, extra_pairs),
        EDGE_COLUMNS,
        label="coalesce(max(label), 0)",
    )
    weighted_edges = _with_large_weight(pairs, memberships).selectExpr(
        *EDGE_COLUMNS, "label + large_weight AS label"
    )
    return weighted_edges.where(f"label >= {least}")


def _iter_candidate_triangles(
    basket_items: DataFrame, top: int, block_items: int
) -> Iterator[DataFrame]:
    """Yield progressively larger candidate sets of weighted triangles.

    The first set with at least ``top`` rows contains the overall ``top`` triangles.
    """
    large_baskets = _large_baskets(basket_items, block_items)
    weights = _small_basket_weights(basket_items, large_baskets)
    if large_baskets.rows:
        small_weights = materialize(weights)
        memberships = _large_basket_items(basket_items, large_baskets)
        yield labelled_triangles(
            Graph(_candidate_edges(small_weights, memberships, top, least=2))
        )
        weights = _candidate_edges(small_weights, memberships, top, least=1)
    edges = materialize(weights, repeated="count_if(label > 1)")
    if 0 < 10 * edges.stats["repeated"] <= edges.rows:
        # When few edges have weight > 1, try the triangles containing those edges first.
        incident_triangles = find_incident_triangles(
            materialize(edges.df.where("label > 1")), edges.df
        ).fillna(1)
        yield incident_triangles.selectExpr(
            "src AS apex",
            "dst AS v",
            "w",
            "src_dst AS apex_v",
            "src_w AS apex_w",
            "dst_w AS v_w",
        )
    yield labelled_triangles(Graph(edges))


def _large_baskets(basket_items: DataFrame, block_items: int) -> MaterializedTable:
    """Return ``basket, blocks`` for baskets with more than ``block_items`` distinct items."""
    candidate_baskets = materialize(
        aggregate(basket_items, ["basket"], n="count(*)").where(f"n > {block_items}")
    )
    if not candidate_baskets.rows:
        return candidate_baskets
    candidate_items = lookup(basket_items, candidate_baskets, "basket", "left_semi")
    basket_sizes = aggregate(
        candidate_items, ["basket"], n="count(DISTINCT item)"
    ).where(f"n > {block_items}")
    return materialize(
        basket_sizes.selectExpr("*", f"ceil(n / {block_items}) AS blocks")
    )


def _large_basket_items(
    basket_items: DataFrame, large_baskets: MaterializedTable
) -> MaterializedTable:
    """Return ``id, baskets``, mapping each item in a large basket to all its large baskets."""
    matched_items = lookup(
        basket_items, large_baskets, "basket", "left_semi"
    ).withColumnRenamed("item", "id")
    return materialize(
        aggregate(matched_items, ["id"], baskets="sort_array(collect_set(basket))")
    )


def _with_large_weight(pairs: DataFrame, memberships: MaterializedTable) -> DataFrame:
    """Add ``large_weight``, the number of large baskets containing both endpoints."""
    for endpoint in EDGE_COLUMNS:
        pairs = lookup(pairs, memberships.keyed_as("id", endpoint), endpoint, "left")
    shared_count_expr = "array_size(array_intersect(src_baskets, dst_baskets))"
    return pairs.selectExpr("*", f"coalesce({shared_count_expr}, 0) AS large_weight")


def _small_basket_weights(
    basket_items: DataFrame, large_baskets: MaterializedTable
) -> DataFrame:
    """Return ``src, dst, label``, where ``label`` counts the small baskets with both items."""
    small_basket_items = (
        lookup(basket_items, large_baskets, "basket", "left_anti")
        if large_baskets.rows
        else basket_items
    )
    return aggregate(_basket_pairs(small_basket_items), EDGE_COLUMNS, label="count(*)")


def _basket_pairs(
    basket_items: DataFrame, large_baskets: MaterializedTable | None = None
) -> DataFrame:
    """Return each item pair ``src < dst`` once per basket containing both items.

    Large baskets are split into blocks, and each pair of blocks is a separate unit of work.
    """
    items_expr = "sort_array(collect_set(item))"
    if not (large_baskets and large_baskets.rows):
        baskets = aggregate(basket_items, ["basket"], items=items_expr)
        return explode_pairs(baskets.select("items"), "items", "src", "dst")
    block_assignments = lookup(
        basket_items, large_baskets, "basket", "left"
    ).selectExpr(
        "basket", "item", "blocks", "coalesce(pmod(xxhash64(item), blocks), 0) AS block"
    )
    blocks = materialize(
        aggregate(block_assignments, ["basket", "blocks", "block"], items=items_expr),
        pairs="coalesce(sum(block * size(items) * size(items)), 0)",
    )
    block_pairs = blocks.df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS partner"
    ).selectExpr("*", "least(block, partner) AS i", "greatest(block, partner) AS j")
    join_keys = ["basket", "i", "j"]
    block_pairs = block_pairs.repartition(
        task_count(basket_items.sparkSession, blocks.stats["pairs"]), *join_keys
    )
    left_blocks = block_pairs.where("block < partner").select(*join_keys, "items")
    right_blocks = block_pairs.where("block > partner").selectExpr(
        *join_keys, "items AS others"
    )
    cross_block_pairs = (
        left_blocks.join(right_blocks.hint("merge"), join_keys)
        .selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(*ordered_pair("one", "other"))
    )
    return explode_pairs(blocks.df.select("items"), "items", "src", "dst").unionByName(
        cross_block_pairs
    )
