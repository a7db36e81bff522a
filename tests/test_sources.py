"""Tests for edge files, graph exports and versioned tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_rows_equal, rows, settings, table
from tests.sample_tables import HIGHEST, LOWEST, EDGE_CASE_LINES, odd_rows
from tricorn.plans.storage import SUCCESS_MARKER_OPTION, materialize
from tricorn.sources import edge_files, graph_store
from tricorn.sources.versioned import VersionedTable


def test_edge_case_lines_are_classified_correctly(spark):
    archive = table(
        spark,
        "edge_lines",
        [(i, str(i), text) for i, text in enumerate(EDGE_CASE_LINES)],
    )
    result = edge_files.count_lines_by_verdict(archive).select(
        "first_line_id", "verdict"
    )
    assert rows(result) == list(enumerate(EDGE_CASE_LINES.values()))


@pytest.mark.parametrize(
    "use",
    [
        pytest.param(lambda edges: edges.select("src").collect(), id="one column"),
        pytest.param(lambda edges: edges.count(), id="no column"),
        pytest.param(
            lambda edges: edges.where("src = 1 AND dst > 0").collect(), id="other rows"
        ),
    ],
)
def test_strict_read_fails_regardless_of_projection_or_filter(spark, tmp_path, use):
    # The second line is intentionally malformed.
    (tmp_path / "edges.csv").write_text("1\t2\n3\tx\n")
    with pytest.raises(PySparkException, match="Bad edge line in .*edges.csv: 3\tx"):
        use(edge_files.read_edge_list(spark, str(tmp_path)))


@pytest.mark.parametrize("name", ["_b.csv", "day/.b.csv", "_day/b.csv"])
def test_hidden_input_files_are_reported(spark, tmp_path, caplog, name):
    for file in ("a.csv", "_SUCCESS", name):
        (tmp_path / "in" / file).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / file).write_text("1\t2\n")
    with pytest.raises(edge_files.HiddenFileError):
        edge_files.read_edge_list(spark, str(tmp_path / "in"))
    edge_files.read_edge_list(
        spark, str(tmp_path / "in"), quarantine=str(tmp_path / "bad")
    )
    assert caplog.text.count("Spark skips") == 1


def test_permissive_read_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "edges.csv").write_bytes(b"src\tdst\r\n1\t2\r\n\r\n1\t2\tx")
    quarantine_path = str(tmp_path / "quarantine")
    edges = edge_files.read_edge_list(
        spark, str(tmp_path / "edges.csv"), quarantine=quarantine_path
    )
    assert rows(edges) == [(1, 2), (1, 2)]
    quarantined_df = spark.read.parquet(quarantine_path).where(
        "endswith(file_path, 'edges.csv')"
    )
    assert rows(quarantined_df.drop("file_path")) == [
        ("", "blank"),
        ("src\tdst", "not_integer"),
    ]


@pytest.mark.parametrize("sep", ["\t", "|", " "])
def test_edge_files_round_trip(spark, tmp_path, sep):
    edges = [(LOWEST, HIGHEST), (0, -1), (0, -1), (5, 5)]
    edge_files.write_edge_list(
        table(spark, "friendships", edges), str(tmp_path / "out"), sep
    )
    assert rows(edge_files.read_edge_list(spark, str(tmp_path / "out"), sep)) == edges


@pytest.mark.parametrize("lines_per_part", [1_000, 20])
def test_restore_text_files_preserves_lines(spark, tmp_path, lines_per_part):
    archive = odd_rows()["edge_lines"]
    path = str(tmp_path / "out")
    edge_files.restore_text_files(
        table(spark, "edge_lines", archive), path, lines_per_part
    )
    lines = edge_files.read_lines(spark, path)
    assert_rows_equal(lines.select("line_text"), [(text,) for _, _, text in archive])
    has_one_part_per_file = len(lines.inputFiles()) == len(
        {name for _, name, _ in archive}
    )
    assert has_one_part_per_file == (lines_per_part == 1_000)


def test_graph_writers_accept_format_and_reject_existing_path(spark, tmp_path):
    edges = table(spark, "friendships", [(1, 2), (2, 1), (2, 1), (2, 3)])
    nodes_path = str(tmp_path / "nodes")
    links_path = str(tmp_path / "links")
    graph_store.write_nodes(edges, nodes_path, format="csv", header="true")
    graph_store.write_relationships(edges, links_path, rel_type="Knows", format="json")
    assert rows(spark.read.csv(nodes_path, header=True)) == [("1", "1"), ("2", "3")]
    links = spark.read.json(links_path, graph_store.RELATIONSHIP_SCHEMA)
    assert rows(links) == [(1, 2, "Knows"), (2, 1, "Knows"), (2, 1, "Knows")]
    with pytest.raises(PySparkException, match="already exists"):
        graph_store.write_nodes(edges, nodes_path)


@pytest.mark.parametrize("compact_every", [2, 100])
def test_versioned_table_supports_upsert_delete_and_time_travel(
    spark, tmp_path, compact_every
):
    def make_batch(*values):
        return table(spark, "friendships", values)

    target = VersionedTable(
        spark, str(tmp_path), "src BIGINT, dst BIGINT", ["src"], compact_every
    )
    assert target.latest_version() is None and rows(target.read()) == []
    target.replace(make_batch((1, 10), (2, 20)), 0)
    target.upsert(make_batch((2, None), (3, 30)), 1)
    target.upsert(make_batch((1, -1), (3, -1)), 2, delete_if="dst < 0")
    target.upsert(make_batch((3, 31)), 3)
    target.upsert(make_batch((9, 99)), 3)
    assert rows(target.read()) == [(2, None), (3, 31)]
    assert rows(target.read(before=2)) == [(1, 10), (2, None), (3, 30)]
    assert len(list(tmp_path.glob("*snapshot*"))) == (2 if compact_every == 2 else 1)
    expired_paths = [
        str(path) for path in tmp_path.glob("v0000000001-*") if compact_every == 2
    ]
    assert (
        target.superseded(before=3) == expired_paths
        and target.superseded(before=2) == []
    )


def test_appended_rows_are_written_exactly_once(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), "id BIGINT", compact_every=2)
    for version in (1, 2, 2, 3):
        target.append(spark.range(version), version)
    assert rows(target.read()) == [(0,), (0,), (0,), (1,), (1,), (2,)]
    assert len(list(tmp_path.glob("v*"))) == 3 and target.superseded(before=4) == []


def test_small_key_lookup_avoids_full_table_scan(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), "src BIGINT, dst BIGINT", ["src"])
    target.replace(
        spark.range(2_000_000).selectExpr("id * 7919 % 2000000 AS src", "1 AS dst"), 0
    )
    keys = [(5, 1), (1_000_000, 1), (1_999_999, 1)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = target.rows_for(materialize(table(spark, "friendships", keys)))
        assert sorted(result.collect()) == keys
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 3 <= scan.metrics().apply("numOutputRows").value() < 100_000


def test_uncommitted_version_is_ignored(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), "id BIGINT")
    target.append(spark.range(2), 0)
    writer_without_marker = spark.range(50, 60).write.option(
        SUCCESS_MARKER_OPTION, "false"
    )
    writer_without_marker.parquet(str(tmp_path / "v0000000001-changes-0"))
    assert target.latest_version() == 0
    target.append(spark.range(2, 3), 1)
    assert rows(target.read()) == [(0,), (1,), (2,)]
