"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import sample_tables
from tricorn import Graph
from tricorn.sources.tables import SCHEMAS
from tricorn.sources.versioned import VersionedTable


def table(spark: SparkSession, name: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(sample_tables.to_arrow_table(name, list(records)))


def build_graph(spark: SparkSession, edges: Iterable[tuple]) -> Graph:
    return Graph.from_rows(table(spark, "friendships", edges))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, converting timestamps to microseconds."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in arrow_table.columns
    ]
    return _sort_rows(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in _sort_rows(expected)
    ]
    assert rows(result) == approx_expected


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.schema.names == expected.schema.names
    assert_rows_equal(result, rows(expected))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_write(write_number: int):
    """Make versioned table writes raise ``Stopped``, starting at ``write_number`` (1-based)."""
    original_write = VersionedTable._write
    call_counter = count(1)

    def failing_write(self, *args):
        if next(call_counter) >= write_number:
            raise Stopped
        original_write(self, *args)

    with patch.object(VersionedTable, "_write", failing_write):
        yield


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [value for value in row if not isinstance(value, float)]
        return [(v is None, str(v) if isinstance(v, list) else v) for v in non_floats]

    return sorted(records, key=sort_key)
