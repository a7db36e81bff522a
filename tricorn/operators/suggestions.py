"""Exact friend suggestions by mutual friend count, without enumerating pairs of a hub's friends.

Mutual friends are counted in two ways. Non-hub nodes have short adjacency lists, which are
expanded within tasks, so only the few pairs that could rank in the top N are shuffled.
Hubs are not expanded: each node has a *signature*, the list of its adjacent hubs, and
the mutual hubs of a pair are the intersection of their signatures.

The remaining candidates share only hubs with a node. Candidates with identical signatures
differ only by id, so only the lowest few ids can rank in the top N. Signatures are joined
on their common subsets, and again only the lowest few ids per subset can qualify.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tricorn.functions.numbers import uniform
from tricorn.functions.pairs import ordered_pair
from tricorn.graph import Graph
from tricorn.operators.cleaning import add_reverse_edges
from tricorn.operators.kernels import OWN_MARKS, top_suggestion_candidates
from tricorn.plans.rows import aggregate, explode_pairs, union_by_name
from tricorn.plans.skew import (
    top_n_per_group,
    lookup,
    skew_inner_join,
    no_hot_keys,
    task_count,
)
from tricorn.plans.storage import MaterializedTable, materialize

MIN_HUB_DEGREE, MAX_HUB_DEGREE = 64, 4_000
MAX_SUBSET_HUBS = 20
# Pairs are array elements, which are much cheaper than rows.
PAIRS_PER_ROW = 4
# Most signatures hold a single hub, where array_contains is cheaper than array_intersect.
MUTUAL_HUBS = """CASE WHEN src_hubs IS NULL OR dst_hubs IS NULL THEN 0
                      WHEN size(src_hubs) = 1 THEN int(array_contains(dst_hubs, src_hubs[0]))
                      WHEN size(dst_hubs) = 1 THEN int(array_contains(src_hubs, dst_hubs[0]))
                      ELSE size(array_intersect(src_hubs, dst_hubs)) END"""


def friend_suggestions(
    graph: Graph, top: int = 5, hub_degree: int | None = None
) -> DataFrame:
    """Find each node's ``top`` non-adjacent nodes by mutual friend count, requiring at least 2.

    Returns ``id, place, candidate, mutual_friends``, with ties broken by lowest id. Nodes above
    ``hub_degree`` are treated as hubs, which affects only performance. The default grows with the
    square root of the edge count to balance adjacency list and signature sizes, and is capped at
    the longest list that one task should expand into pairs.
    """
    if hub_degree is None:
        hub_degree = min(
            max(math.isqrt(graph.edges.rows // 8), MIN_HUB_DEGREE), MAX_HUB_DEGREE
        )
    arcs = materialize(
        graph.lookup(graph.arcs(), graph.nodes.select("id AS src", "degree"), "src")
    )
    hub_arcs = arcs.df.where(f"degree > {hub_degree}").withColumnRenamed("dst", "id")
    signatures = materialize(
        aggregate(
            hub_arcs, ["id"], hubs="sort_array(collect_list(struct(degree, src))).src"
        )
    )
    non_hub_counts = _non_hub_candidates(graph, arcs, top, hub_degree)
    arcs.release()
    candidates_and_edges = union_by_name(
        non_hub_counts.df,
        _hub_only_candidates(graph, signatures, top, hub_degree).selectExpr(
            *ordered_pair()
        ),
        graph.edges.df.selectExpr("src", "dst", "true AS joined"),
    )
    # A missing non-hub count can default to 0: the pair would miss the top N even with its count.
    pairs = aggregate(
        candidates_and_edges.repartition(graph.tasks(rows_per_edge=4), "src", "dst"),
        ["src", "dst"],
        shared="coalesce(max(shared), 0)",
        joined="bool_or(joined)",
    )
    non_adjacent_pairs = graph.at_both_ends(
        pairs.where("joined IS NULL"), signatures, "left"
    )
    # Wrap the sum in a generator so that it is evaluated once and not recomputed for the filter.
    scored = non_adjacent_pairs.selectExpr(
        "src", "dst", f"explode(array(shared + {MUTUAL_HUBS})) AS mutual"
    )
    candidates = add_reverse_edges(scored.where("mutual >= 2"))
    return top_n_per_group(candidates, "src", "mutual DESC, dst", top).selectExpr(
        "src AS id", "place", "dst AS candidate", "mutual AS mutual_friends"
    )


def _non_hub_candidates(
    graph: Graph, arcs: MaterializedTable, top: int, hub_degree: int
) -> MaterializedTable:
    """Count ``shared`` non-hub friends for the pairs ``src < dst`` that could rank in the top N.

    Each non-hub node is assigned to a block, which receives one copy of every adjacency list that
    contains any of its nodes. Nodes with the same highest-degree non-hub friend are co-located to
    limit replication of long lists. A hub appears in too many lists for one block, so its pairs
    are exploded into rows instead.
    """
    is_expandable = f"degree BETWEEN 2 AND {hub_degree}"
    estimated_pairs = (
        graph.nodes.df.where(is_expandable)
        .selectExpr("sum(degree * degree)")
        .first()[0]
        or 0
    )
    num_blocks = task_count(graph.spark, estimated_pairs // PAIRS_PER_ROW)
    partition_key_expr = f"max_by(xxhash64(src), IF({is_expandable}, degree + {uniform(0, 'src')}, NULL))"
    block_assignments = aggregate(
        arcs.df,
        ["dst"],
        block=f"IF(count(*) > {hub_degree}, NULL, pmod({partition_key_expr}, {num_blocks}))",
        mark=f"bit_or(IF(degree > {hub_degree}, {_hub_bitmask_sql(graph)}, 0L))",
    )
    block_assignments = materialize(block_assignments)
    members = graph.lookup(
        arcs.df.where(is_expandable).select("src", "dst"), block_assignments, "dst"
    )
    members_by_block = aggregate(
        members.repartition(graph.tasks(rows_per_edge=8), "src"),
        ["src", "block"],
        members="collect_list(struct(dst, mark))",
    )
    adjacency = aggregate(
        members_by_block,
        ["src"],
        hubs="flatten(collect_list(IF(block IS NULL, members.dst, NULL)))",
        members="flatten(collect_list(IF(block IS NULL, NULL, members)))",
        blocks="flatten(collect_list(IF(block IS NULL, NULL, array_repeat(block, size(members)))))",
    )
    columns = (
        "src",
        "hubs",
        "members.dst AS friends",
        "members.mark AS marks",
        "blocks",
    )
    adjacency = materialize(adjacency.selectExpr(*columns))
    replicated_lists = adjacency.df.where("size(friends) > 1").drop("hubs")
    replicated_lists = replicated_lists.selectExpr(
        "*", "explode(array_distinct(blocks)) AS block"
    )
    non_hub_pair_counts = (
        replicated_lists.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: top_suggestion_candidates(block, top),
            "src BIGINT, dst BIGINT, shared BIGINT",
        )
    )
    hub_to_non_hub = adjacency.df.selectExpr("explode(hubs) AS src", "friends")
    hub_to_non_hub = hub_to_non_hub.selectExpr("src", "explode(friends) AS dst")
    hub_to_hub = explode_pairs(
        adjacency.df.selectExpr("sort_array(hubs) AS hubs"), "hubs", "src", "dst"
    )
    hub_pair_counts = aggregate(
        union_by_name(hub_to_non_hub, hub_to_hub), ["src", "dst"], shared="count(*)"
    )
    pair_counts = materialize(
        union_by_name(non_hub_pair_counts, hub_pair_counts).selectExpr(
            *ordered_pair(), "shared"
        )
    )
    block_assignments.release()
    adjacency.release()
    return pair_counts


def _hub_bitmask_sql(graph: Graph) -> str:
    """Build SQL for the bitmask of hub ``src``. The largest hubs get dedicated bits; others share."""
    largest_hubs = graph.nodes.df.orderBy("degree", "id", ascending=False).take(
        OWN_MARKS
    )
    dedicated_bit_exprs = (
        f"IF(src = {node.id}L, {bit}, NULL)" for bit, node in enumerate(largest_hubs)
    )
    shared_bit_expr = f"{OWN_MARKS} + pmod(hash(src), {63 - OWN_MARKS})"
    return (
        f"shiftleft(1L, coalesce({', '.join([*dedicated_bit_exprs, shared_bit_expr])}))"
    )


def _hub_only_candidates(
    graph: Graph, signatures: MaterializedTable, top: int, hub_degree: int
) -> DataFrame:
    """Return ``src, dst`` for a superset of the suggestions whose mutual friends are all hubs.

    Ranked by mutual hub count and id, a node's first ``top + 1 + degree`` entries include at least
    ``top`` non-adjacent nodes. Non-hub mutual friends can only raise their scores, so no later
    entry can qualify on hubs alone. Non-hub nodes with the same signature form an equivalence
    *class* and share one ranking. Each hub is its own class and keeps all entries.
    """
    members = lookup(
        graph.nodes.df, signatures.where("size(hubs) >= 2"), "id", hot=no_hot_keys
    )
    members = members.selectExpr(
        "id", "hubs", f"{top} + 1 + degree AS depth", f"degree > {hub_degree} AS is_hub"
    )
    non_hubs = members.where("NOT is_hub")
    hubs = members.where("is_hub")
    lowest_ids = top_n_per_group(
        non_hubs.select("hubs", "id"), "hubs", "id", top + 1 + hub_degree
    )
    non_hub_classes = aggregate(
        union_by_name(non_hubs.select("hubs", "depth"), lowest_ids),
        ["hubs"],
        id="min(id)",
        depth="max(depth)",
        leaders="sort_array(collect_list(id))",
    )
    classes = materialize(
        union_by_name(
            non_hub_classes, hubs.selectExpr("hubs", "id", "array(id) AS leaders")
        )
    )

    nearest_classes = top_n_per_group(
        _class_overlaps(classes), "src", "overlap DESC, dst", "depth"
    )
    # A class at rank p follows at least p - 1 entries, so only its first members are needed.
    class_members = classes.select("id AS dst", "leaders")
    candidates = lookup(
        materialize(nearest_classes).df, class_members, "dst"
    ).selectExpr(
        "src",
        "depth",
        "overlap",
        "explode(slice(leaders, 1, int(depth + 1 - place))) AS dst",
    )
    rankings = aggregate(
        top_n_per_group(candidates, "src", "overlap DESC, dst", "depth"),
        ["src"],
        ranking="sort_array(collect_list(struct(place, dst))).dst",
    )
    signature_rankings = lookup(
        rankings, classes.select("id AS src", "hubs"), "src", hot=no_hot_keys
    )
    non_hub_pairs = lookup(
        non_hubs, materialize(signature_rankings.drop("src")), "hubs"
    ).selectExpr("id AS src", "explode(slice(ranking, 1, int(depth))) AS dst")
    hub_pairs = _find_hub_overlaps(
        hubs.select("id", "hubs"), signatures.where("size(hubs) >= 2")
    )
    return non_hub_pairs.unionByName(hub_pairs.select("src", "dst")).where("src != dst")


def _class_overlaps(classes: MaterializedTable) -> DataFrame:
    """Return ``src, depth, dst, overlap`` rows covering each class's ``depth`` nearest classes.

    Pairwise comparison is used only for signatures with more subsets than there are classes,
    or with more than ``MAX_SUBSET_HUBS`` hubs.
    """
    max_signature_size = min(classes.rows.bit_length(), MAX_SUBSET_HUBS)
    classes = classes.select("id", "hubs", "depth")
    short_signatures = classes.where(f"size(hubs) <= {max_signature_size}")
    long_signatures = materialize(
        classes.df.where(f"size(hubs) > {max_signature_size}")
    )
    overlap_dfs = [_overlaps_by_subset(short_signatures)]
    if long_signatures.rows:
        for sources, targets in (
            (long_signatures, classes),
            (short_signatures, long_signatures),
        ):
            overlap_dfs.append(
                _find_hub_overlaps(sources.df.where("depth IS NOT NULL"), targets)
            )
    return union_by_name(*overlap_dfs)


def _overlaps_by_subset(classes: MaterializedTable) -> DataFrame:
    """Pair each class with the ``depth`` lowest-id classes sharing each subset of its signature.

    A higher-id class ranks below these unless it also shares a larger subset. Once a subset is
    shared by ``depth`` classes, smaller subsets cannot add a top candidate and are skipped.
    """
    masks_expr = "explode(sequence(3, shiftleft(1, size(hubs)) - 1)) AS mask"
    subsets = materialize(
        classes.df.repartition(
            task_count(classes.df.sparkSession, 256 * classes.rows), "id"
        )
        .selectExpr("*", masks_expr)
        .where("bit_count(mask) >= 2")
        .selectExpr(
            "id", "depth", "filter(hubs, (hub, i) -> getbit(mask, i) = 1) AS subset"
        )
    )
    subset_stats = aggregate(subsets.df, ["subset"], n="count(*)", wanted="max(depth)")
    subset_stats = materialize(subset_stats.where("n > 1 AND wanted > 0"))
    shared_subsets = materialize(lookup(subsets, subset_stats, "subset"))
    lowest_ids = top_n_per_group(shared_subsets.df, "subset", "id", "wanted")
    ids_by_subset = materialize(
        aggregate(lowest_ids, ["subset"], ids="sort_array(collect_list(id))")
    )
    size_thresholds = aggregate(
        shared_subsets.df.where("n >= depth"), ["id"], enough="max(size(subset))"
    )
    probes = lookup(
        shared_subsets.where("depth IS NOT NULL"),
        classes.derive(size_thresholds),
        "id",
        "left",
    )
    matches = lookup(
        probes.where("size(subset) >= coalesce(enough, 0)"), ids_by_subset, "subset"
    ).selectExpr(
        "id AS src",
        "depth",
        "explode(slice(ids, 1, int(depth))) AS dst",
        "size(subset) AS n",
    )
    self_matches = classes.df.dropna().selectExpr(
        "id AS src", "depth", "id AS dst", "size(hubs) AS n"
    )
    return aggregate(
        matches.unionByName(self_matches), ["src", "depth", "dst"], overlap="max(n)"
    )


def _find_hub_overlaps(sources: DataFrame, targets: MaterializedTable) -> DataFrame:
    """Pair each source ``src`` with every target ``dst`` whose hub ``overlap`` is at least two.

    Such a pair must share a hub other than the source's largest. The largest hub is therefore
    excluded from the join and checked only for pairs that matched on a smaller hub.
    """
    passthrough_columns = [
        column for column in sources.columns if column not in ("id", "hubs")
    ]
    inverted_index = materialize(
        targets.df.selectExpr("id AS dst", "explode(hubs) AS hub")
    )
    num_partitions = task_count(sources.sparkSession, 64 * inverted_index.rows)
    probes = sources.repartition(num_partitions, "id").selectExpr(
        "id AS src",
        *passthrough_columns,
        "element_at(hubs, -1) AS largest",
        "explode(slice(hubs, 1, size(hubs) - 1)) AS hub",
    )
    matches = aggregate(
        skew_inner_join(inverted_index, probes, "hub"),
        ["src", *passthrough_columns, "largest", "dst"],
        n="count(*)",
    )
    scored = lookup(matches, targets.select("id AS dst", "hubs"), "dst").selectExpr(
        "src",
        *passthrough_columns,
        "dst",
        "n + int(array_contains(hubs, largest)) AS overlap",
    )
    return scored.where("overlap >= 2")
