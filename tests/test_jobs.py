"""Tests for batch job and CLI outputs, idempotency and restart behavior."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.helpers import (
    Stopped,
    assert_matches_sql,
    build_graph,
    rows,
    stop_before_write,
    table,
)
from tests.sample_tables import HIGHEST, START_MICROS
from tricorn import Graph
from tricorn.cli import main
from tricorn.jobs.bulk_files import export_bulk_files
from tricorn.jobs.edge_files import read_export
from tricorn.jobs.live_graph import EdgeSnapshot, NodeTriangles
from tricorn.jobs.store_sync import link_table, sync_friendships
from tricorn.jobs.triangle_tables import STAGES, open_tables, publish_triangle_tables
from tricorn.queries import changes, triangles
from tricorn.queries.shared_sql import CHANGED_GRAPH
from tricorn.sources.tables import load_table
from tricorn.streaming.triangles import RunningTotals


@pytest.fixture
def edge_folder(tmp_path):
    """Write a diamond graph as two edge files, one with a header row."""
    folder = tmp_path / "edges"
    folder.mkdir()
    (folder / "a.csv").write_text("src\tdst\n1\t2\n1\t3\n")
    (folder / "b.csv").write_text("2\t3\n2\t4\n3\t4\n")
    return folder


def test_count_fails_on_malformed_lines_without_quarantine(
    spark, edge_folder, tmp_path, capsys
):
    with pytest.raises(PySparkException, match="Bad edge line"):
        main(["count", str(edge_folder)], spark)
    main(["count", str(edge_folder), "--quarantine", str(tmp_path / "bad")], spark)
    assert capsys.readouterr().out == "2\n"
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1


def test_replacing_export_requires_overwrite_flag(spark, edge_folder, tmp_path):
    output = str(tmp_path / "store")
    main(["export-graph", str(edge_folder), output], spark)
    (edge_folder / "c.csv").write_text("4\t9\n")
    with pytest.raises(FileExistsError):
        main(["export-graph", str(edge_folder), output], spark)
    assert [df.count() for df in read_export(spark, output)] == [3, 3]
    main(["export-graph", str(edge_folder), output, "--overwrite"], spark)
    assert [df.count() for df in read_export(spark, output)] == [4, 5]


def test_subgraph_export_uses_full_graph_degrees(spark, edge_folder, tmp_path):
    main(
        ["export-subgraphs", str(edge_folder), str(tmp_path / "out"), "-n", "1"], spark
    )
    assert rows(spark.read.parquet(str(tmp_path / "out/nodes"))) == [
        (1, 2),
        (2, 3),
        (3, 3),
    ]
    assert spark.read.parquet(str(tmp_path / "out/relationships")).count() == 3


def test_export_commands_accept_format_option(spark, edge_folder, tmp_path):
    main(
        ["export-graph", str(edge_folder), str(tmp_path / "all"), "--format", "csv"],
        spark,
    )
    nodes, links = read_export(spark, str(tmp_path / "all"), "csv")
    assert rows(nodes) == [(1, 2), (2, 2), (3, 1)]
    assert rows(links) == [(*pair, "FriendsWith") for pair in ((1, 2), (1, 3), (2, 3))]
    main(
        [
            "export-subgraphs",
            str(edge_folder),
            str(tmp_path / "one"),
            "--format",
            "json",
        ],
        spark,
    )
    assert spark.read.json(str(tmp_path / "one/relationships")).count() == 3


def test_bulk_export_round_trips_edge_case_values(spark, tmp_path):
    handles = [None, "", " a ", '"', '""', 'a,"b"\\', "\\n", "a\nb", "a\r\nb"]
    handles += ["\r", "\t", "\0", "#友"]
    accounts = [
        (i, text, text, START_MICROS - 7**i * 999_983)
        for i, text in enumerate(handles[:12])
    ]
    accounts += [(12, handles[12], None, None)]
    graph = build_graph(spark, [(i, 99) for i in range(13)])
    nodes, _ = export_bulk_files(
        graph, table(spark, "accounts", accounts), str(tmp_path)
    )
    assert rows(nodes.drop("degree", "triangles")) == [
        *accounts,
        (99, None, None, None),
    ]


def test_invalid_apex_totals_are_not_published(
    spark, odd_folder, tmp_path, monkeypatch
):
    invalid_totals = spark.range(1).selectExpr("id AS apex", "1 AS triangles")
    monkeypatch.setitem(STAGES, "apex_totals", lambda graph: invalid_totals)
    with pytest.raises(RuntimeError, match="apex_totals sums to 1,"):
        publish_triangle_tables(
            load_table(spark, odd_folder, "friendships"), str(tmp_path)
        )
    assert not open_tables(spark, str(tmp_path))["apex_totals"].has(0)


def test_graph_release_deletes_materialized_files(spark):
    graph = build_graph(spark, [(1, 2)])
    files = [
        Path(urlparse(uri).path)
        for stored in graph.prepare()
        for uri in stored.df.inputFiles()
    ]
    graph.release()
    assert files and not any(file.exists() for file in files)


def test_cli_lists_and_runs_queries_by_name(spark, odd_folder, odd, tmp_path, capsys):
    main(["list"])
    assert "total_triangles: Count the triangles exactly.\n" in capsys.readouterr().out
    main(
        ["query", "total_triangles", odd_folder, "--output", str(tmp_path / "out")],
        spark,
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(len(odd.triangles),)]


def test_publish_prints_table_summary(spark, odd_folder, odd, tmp_path, capsys):
    main(["publish", f"{odd_folder}/friendships.parquet", str(tmp_path)], spark)
    assert f"|triangles|{len(odd.triangles)}|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_follow_processes_only_new_events(spark, tmp_path):
    edges_path, events_path, output = (
        str(tmp_path / name) for name in ("edges", "inbox", "out")
    )
    table(spark, "friendships", [(1, 2)]).write.parquet(edges_path)
    with pytest.raises(SystemExit):
        main(["follow", "totals", events_path, output], spark)
    for event_id, expected_totals in ((1, (2, 0, 0)), (2, (3, 1, 1))):
        event = (event_id, event_id, 3, "add", START_MICROS, START_MICROS)
        table(spark, "friend_events", [event]).write.parquet(events_path, mode="append")
        main(["follow", "totals", events_path, output, "--edges", edges_path], spark)
        assert rows(RunningTotals(spark, output).totals.read()) == [expected_totals]


@pytest.mark.parametrize("finished", [1, 2, 3])
def test_publish_resumes_after_interruption(spark, odd_folder, tmp_path, finished):
    friendships = load_table(spark, odd_folder, "friendships")
    with stop_before_write(finished + 1), pytest.raises(Stopped):
        publish_triangle_tables(friendships, str(tmp_path))
    # Once the oriented edges are published, the input is no longer needed.
    report = publish_triangle_tables(
        friendships.where(str(finished < 2)), str(tmp_path)
    )
    assert_matches_sql(report, odd_folder, triangles.RESUMABLE_TRIANGLE_TABLES_SQL)
    triangles_df = open_tables(spark, str(tmp_path))["triangles"].read()
    assert_matches_sql(triangles_df, odd_folder, triangles.LIST_TRIANGLES_SQL)
    assert len(list(tmp_path.glob("*/v*"))) == 4


def test_publish_fails_on_inconsistent_triangle_tables(spark, odd_folder, tmp_path):
    invalid_totals = spark.range(1).selectExpr("id AS apex", "1 AS triangles")
    open_tables(spark, str(tmp_path))["apex_totals"].replace(invalid_totals, 0)
    with pytest.raises(RuntimeError, match="apex_totals sums to 1,"):
        publish_triangle_tables(
            load_table(spark, odd_folder, "friendships"), str(tmp_path)
        )


def test_sync_deduplicates_friendships_and_preserves_other_links(
    spark, odd_folder, odd, tmp_path
):
    friendships = load_table(spark, odd_folder, "friendships")
    stored_links = load_table(spark, odd_folder, "stored_links")
    target = link_table(spark, str(tmp_path))
    target.replace(stored_links, 0)
    with stop_before_write(1), pytest.raises(Stopped):
        sync_friendships(friendships, target)
    plan = sync_friendships(friendships, target)

    synced_links = target.read()
    other_links_filter = "rel_type != 'FriendsWith'"
    symmetric_edges = sorted(odd.edges + [edge[::-1] for edge in odd.edges])
    assert (
        rows(synced_links.where(f"NOT {other_links_filter}").select("src", "dst"))
        == symmetric_edges
    )
    assert rows(synced_links.where(other_links_filter)) == rows(
        stored_links.where(other_links_filter)
    )
    new_ids = synced_links.select("link_id").subtract(stored_links.select("link_id"))
    assert new_ids.count() == plan.where("outcome = 'insert'").count()
    assert rows(sync_friendships(friendships, target).select("outcome").distinct()) == [
        ("keep",)
    ]
    assert target.latest_version() == 1


def test_sync_scales_partitions_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tricorn.plans.skew.ROWS_PER_TASK", 100)
    target = link_table(spark, str(tmp_path))
    star_edges = table(spark, "friendships", [(0, leaf) for leaf in range(1, 601)])
    plan = sync_friendships(star_edges, target)
    rows_per_file = rows(plan.groupBy("_metadata.file_name").count().select("count"))
    assert sum(n for (n,) in rows_per_file) == 1_200 and max(rows_per_file) < (200,)


def test_sync_allocates_unused_ids_when_max_id_is_in_use(spark, tmp_path):
    target = link_table(spark, str(tmp_path))
    existing_links = [
        (link_id, 8, 9, "Blocks", START_MICROS) for link_id in (0, 1, 5, HIGHEST)
    ]
    target.replace(table(spark, "stored_links", existing_links), 0)
    sync_friendships(table(spark, "friendships", [(1, 2), (2, 3)]), target)
    counts = target.read().groupBy("rel_type").count()
    assert rows(counts) == [("Blocks", 4), ("FriendsWith", 4)]


def test_event_merge_is_idempotent(spark, odd_folder, tmp_path):
    snapshot = EdgeSnapshot(spark, str(tmp_path))
    for batch_id in (1, 1, 2):
        snapshot.start(load_table(spark, odd_folder, "friendships"))
        snapshot.apply(load_table(spark, odd_folder, "friend_events"), batch_id)
    assert_matches_sql(
        snapshot.table.edges(), odd_folder, changes.MERGE_EDGE_CHANGES_SQL
    )
    reason_counts = snapshot.quarantine.read().groupBy("reason").count()
    assert rows(reason_counts) == [
        ("missing_id", 2),
        ("self_loop", 1),
        ("unknown_type", 5),
    ]


def test_incremental_node_totals_match_full_recompute(spark, odd_folder, tmp_path):
    events = load_table(spark, odd_folder, "friend_events")
    job = NodeTriangles(spark, str(tmp_path))
    job.start(load_table(spark, odd_folder, "friendships"))
    with stop_before_write(2), pytest.raises(Stopped):
        job.apply(events, 1)
    assert_matches_sql(
        job.apply(events, 1), odd_folder, changes.INCREMENTAL_NODE_TRIANGLES_SQL
    )
    assert rows(job.apply(events, 2)) == []
    recompute_sql = f"""WITH {CHANGED_GRAPH} SELECT id, count(*) AS triangles
                  FROM (SELECT unnest([a, b, c]) AS id FROM next_triples) GROUP BY id"""
    assert_matches_sql(job.totals.read(), odd_folder, recompute_sql)


def test_bulk_export_does_not_join_degrees_to_relationships(spark, tmp_path):
    graph = build_graph(spark, [(1, 2), (1, 3), (2, 3), (3, 4)])
    graph.prepare()
    with patch.object(Graph, "with_degrees", side_effect=AssertionError):
        nodes, _ = export_bulk_files(graph, table(spark, "accounts", []), str(tmp_path))
    counts = nodes.select("id", "degree", "triangles")
    assert rows(counts) == [(1, 2, 1), (2, 2, 1), (3, 3, 1), (4, 1, 0)]
