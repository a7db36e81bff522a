"""Tests comparing catalog queries with their reference SQL on generated, edge-case and empty tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, get_executed_plan, rows, settings
from tricorn.queries import catalog

QUERIES = catalog()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Non-BIGINT result columns, grouped by data type.
COLUMNS_BY_TYPE = {
    "array<bigint>": "apexes members neighbors",
    "array<float>": "embedding",
    "array<struct<v:bigint,w:bigint>>": "rim",
    "boolean": "already_friends held_out is_clean is_forward is_new two_way",
    "date": "event_date",
    "decimal(38,0)": "node_sets",
    "double": """
        adamic_adar assortativity closed_share clustering cohesion density effective_size
        estimate expected_edges fake_score higher_clustering jaccard lower_bound mean_clustering
        network_constraint outlier_score overlap probability score share_at_least similarity
        transitivity upper_bound z_score
    """,
    "int": "clique_size new_edges picked_by place role trial",
    "string": """
        closing_band edge_set event_type file_name handle home_area kind label_set node_order
        opening_band outcome rel_type shape table_name verdict
    """,
    "timestamp": "event_time first_time hour_start joined_at last_time",
}
COLUMN_TYPES = {
    column: dtype
    for dtype, columns in COLUMNS_BY_TYPE.items()
    for column in columns.split()
}
ROW_COUNTS = {
    "sample_triangles": 1_000,
    "approx_clique_census": 5,
    "triangle_significance": 11,
}

# Expected output on empty tables for queries without reference SQL. Defaults to no rows.
ZERO_REPORTS = {
    "approx_clique_census": [(size, 0.0) for size in range(4, 9)],
    "approx_total_triangles": [(0.0, 0.0, 0.0)],
    "four_node_motif_census": [
        (shape, 0)
        for shape in ("clique", "cycle", "diamond", "path", "star", "tailed_triangle")
    ],
    "stream_approx_triangles": [(0.0,)],
    "triangle_significance": [(trial, 0, 0, None) for trial in range(11)],
}


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Run the class's selected queries concurrently, since small jobs spend most of their time waiting."""

    def run_query(name):
        result = QUERIES[name](spark, folder)
        return result.toArrow(), get_executed_plan(result)

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = {item.callspec.params["name"] for item in selected_tests}
    with settings(spark, request.cls.SETTINGS), ThreadPoolExecutor(8) as pool:
        yield {name: pool.submit(run_query, name) for name in sorted(query_names)}
        pool.shutdown(cancel_futures=True)


class TestGeneratedTables:
    SETTINGS = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(data_root):
        return f"{data_root}/sf0.001"

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_query_matches_reference_sql(self, results, folder, name):
        result, plan = results[name].result()
        assert result.num_rows > 0
        assert_matches_sql(result, folder, REFERENCE_SQL[name])
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


class TestOddRowsWithoutBroadcasts:
    SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(odd_folder):
        return odd_folder

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_query_matches_reference_sql(self, results, folder, name):
        result, plan = results[name].result()
        assert result.num_rows > 0
        assert_matches_sql(result, folder, REFERENCE_SQL[name])
        assert not [
            operator
            for operator in (*UNSCALABLE_OPERATORS, "Broadcast")
            if operator in plan
        ]


class TestEmptyTables:
    SETTINGS = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(empty_folder):
        return empty_folder

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_handles_empty_input(self, results, folder, name):
        result, _ = results[name].result()
        if name in REFERENCE_SQL:
            assert_matches_sql(result, folder, REFERENCE_SQL[name])
        else:
            assert rows(result) == ZERO_REPORTS.get(name, [])
