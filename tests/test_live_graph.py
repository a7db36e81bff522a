"""Tests for incremental graph updates with batches too large to broadcast."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations
from unittest.mock import patch

from tests.helpers import assert_rows_equal, get_executed_plan, rows, table
from tricorn.jobs.live_graph import AdjacencyIndex, NodeTriangles
from tricorn.operators import neighbors
from tricorn.plans.storage import materialize


def test_triangle_changes_plan_has_no_join(spark, no_broadcast, tmp_path):
    index = AdjacencyIndex(spark, str(tmp_path))
    index.start(table(spark, "friendships", [*combinations(range(3), 2), (0, 3)]))
    edge_changes = [(1, 3, 1), (2, 3, 1), (0, 1, -1)]
    edge_changes = materialize(
        spark.createDataFrame(edge_changes, "src LONG, dst LONG, change INT")
    )
    result = index.triangle_changes(edge_changes, 1)
    assert "Join" not in get_executed_plan(result)
    assert rows(result) == [(0, 1, 2, -1), (0, 2, 3, 1), (1, 2, 3, 1)]


def test_common_neighbors_across_blocks_and_hubs(
    spark, odd_graph, odd, no_broadcast, monkeypatch
):
    nodes = sorted(odd.near, key=odd.degree, reverse=True)
    monkeypatch.setattr(neighbors, "MAX_BLOCK_DEGREE", odd.degree(nodes[3]) - 1)
    monkeypatch.setattr("tricorn.plans.blocks.ROWS_PER_BLOCK", 2 * len(odd.edges))
    pairs = list(combinations(sorted({*nodes[:12], *nodes[-6:]}), 2))
    query_pairs = materialize(table(spark, "friendships", pairs))
    expected = [(*pair, w) for pair in pairs for w in odd.common(*pair)]
    expected += [(*pair, None) for pair in pairs if pair[1] in odd.near[pair[0]]]
    assert_rows_equal(
        neighbors.find_common_neighbors(query_pairs, odd_graph.arcs(), odd_graph.nodes),
        expected,
    )


def test_only_removed_edges_are_looked_up(spark, no_broadcast, tmp_path):
    job = NodeTriangles(spark, str(tmp_path))
    ts = datetime(2024, 1, 1)
    job.start(table(spark, "friendships", combinations(range(5), 2)))
    with patch.object(
        job.table.pairs, "rows_for", wraps=job.table.pairs.rows_for
    ) as lookup_spy:
        for batch_id in (1, 2):
            job.apply(
                table(
                    spark, "friend_events", [(batch_id, 0, batch_id, "remove", ts, ts)]
                ),
                batch_id,
            )
    assert rows(job.totals.read()) == [(0, 1), (1, 3), (2, 3), (3, 4), (4, 4)]
    assert max(call.args[0].rows for call in lookup_spy.call_args_list) == 1
