"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os

import pytest

from tests import sample_tables
from tests.brute_force import BruteForceGraph
from tests.helpers import settings
from tricorn import Graph, build_session
from tricorn.sources.tables import friendship_graph


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tricorn-tests",
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a fractional-hour UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.default.parallelism": "4",
            "spark.buffer.pageSize": "1m",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the join strategy for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set.")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return sample_tables.write(tmp_path_factory.mktemp("odd"), sample_tables.odd_rows())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return sample_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd_graph(spark, odd_folder) -> Graph:
    return friendship_graph(spark, odd_folder)


@pytest.fixture(scope="session")
def odd() -> BruteForceGraph:
    return BruteForceGraph(sample_tables.odd_rows()["friendships"])


@pytest.fixture(scope="session")
def social_graph(spark, data_root) -> Graph:
    """Load a skewed graph of about 7,000 nodes with one dominant hub."""
    return friendship_graph(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def social(data_root) -> BruteForceGraph:
    return BruteForceGraph(sample_tables.read(f"{data_root}/sf0.01", "friendships"))
