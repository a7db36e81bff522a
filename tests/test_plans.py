"""Tests for materialized intermediate results and skew-aware joins."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan, rows, settings
from tricorn.plans import skew
from tricorn.plans.rows import add_row_index
from tricorn.plans.storage import materialize, scratch_scope, get_shared_root


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 7."""
    key_expr = "IF(id % 2 = 0, 7, nullif(id % 501, 3)) AS key"
    return spark.range(8_000).selectExpr(key_expr, "id AS row")


@pytest.fixture(scope="module")
def names(spark):
    return materialize(spark.range(400).selectExpr("id AS key", "string(id) AS name"))


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and pin the shuffle partition count so only the library mitigates skew."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    with settings(spark, conf):
        yield


def max_partition_fraction(df) -> float:
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, no_broadcast, how):
    assert rows(skew.lookup(skewed, names, "key", how)) == rows(
        skewed.join(names.df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(
    skewed, names, no_broadcast, fixed_partitions
):
    assert len(skew.hot_keys(skewed, "key")) == 1
    assert max_partition_fraction(skewed.join(names.df, "key")) > 0.5
    assert max_partition_fraction(skew.lookup(skewed, names, "key")) < 0.15


def test_duplicate_rows_are_spread_across_partitions(
    spark, names, no_broadcast, fixed_partitions
):
    duplicates = spark.range(8_000, numPartitions=40).selectExpr(
        "7 + id div 10000 AS key"
    )
    assert max_partition_fraction(skew.lookup(duplicates, names, "key")) < 0.25


def test_salted_join_recovers_from_lost_shuffle_output(
    spark, skewed, names, no_broadcast, fixed_partitions
):
    row_iterator = skew.lookup(
        skewed.repartition("row"), names, "key"
    ).toLocalIterator()
    first_row = next(row_iterator)
    # Simulate executor loss so the remaining partitions must read recomputed shuffle output.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted([first_row, *row_iterator]) == rows(skewed.join(names.df, "key"))


def test_skew_inner_join_handles_hot_key_on_both_sides(
    skewed, no_broadcast, fixed_partitions
):
    probes = materialize(skewed.where("row < 2000").withColumnRenamed("row", "probe"))
    left = skewed.where("row >= 6000")
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(key, row, probe))")
    result = skew.skew_inner_join(probes, left, "key")
    expected = left.join(probes.df, "key")
    assert rows(result.selectExpr(*checksum_exprs)) == rows(
        expected.selectExpr(*checksum_exprs)
    )
    assert max_partition_fraction(result) < 0.15


def test_salt_buckets_scale_with_key_frequency(spark, fixed_partitions):
    key_counts = {1: 600, 2: 100, 3: 20, 4: 10}
    assert skew.allocate_salt_buckets(spark, key_counts, 1_000) == {1: 64, 2: 16, 3: 4}


def test_self_semi_join_handles_hot_and_cold_keys(
    skewed, no_broadcast, fixed_partitions
):
    result = skew.self_semi_join(skewed, "key", "b.row = a.row + 1002").distinct()
    keyed_rows = {(key, row) for key, row in rows(skewed) if key is not None}
    assert rows(result) == sorted(
        (key, row) for key, row in keyed_rows if (key, row + 1002) in keyed_rows
    )


def test_only_tables_under_threshold_are_broadcast(spark):
    array_table = materialize(
        spark.range(100).selectExpr("id", "sequence(1L, 1000L) AS members")
    )
    assert 800_000 < array_table.size < 900_000
    assert skew.fits_broadcast(array_table)
    with settings(spark, {skew.BROADCAST_BYTES: "500000"}):
        assert not skew.fits_broadcast(array_table)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        assert not skew.fits_broadcast(array_table)


@pytest.mark.parametrize(
    ("share", "join"),
    [(1, "BroadcastHashJoin"), (0.5, "ShuffledHashJoin"), (0.1, "SortMergeJoin")],
)
def test_join_strategy_depends_on_measured_size(spark, skewed, names, share, join):
    with settings(spark, {skew.BROADCAST_BYTES: str(int(share * names.size))}):
        joined = skew.lookup(skewed, names, "key", "left")
    assert rows(joined) == rows(skewed.join(names.df, "key", "left"))
    assert join in get_executed_plan(joined)


@pytest.mark.parametrize("limit", [3, 1500, "IF(key = 7, 100, 2)"])
def test_top_n_per_group_matches_row_number_window(skewed, limit):
    rank_expr = "row_number() OVER (PARTITION BY key ORDER BY row DESC) AS place"
    result = skew.top_n_per_group(skewed, "key", "row DESC", limit)
    assert rows(result) == rows(
        skewed.selectExpr("*", rank_expr).where(f"place <= {limit}")
    )


def test_row_index_is_contiguous_across_partitions(spark, fixed_partitions):
    unsorted_df = spark.range(1_000).selectExpr("id * 7 % 1000 AS value")
    assert rows(add_row_index(unsorted_df, ["value"], "position")) == [
        (n, n) for n in range(1_000)
    ]


def test_materialized_files_remain_in_checkpoint_dir_until_released(spark):
    materialized = materialize(spark.range(10), highest="max(id)")
    files = [Path(urlparse(uri).path) for uri in materialized.df.inputFiles()]
    assert (materialized.rows, materialized.stats) == (10, {"highest": 9})
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )
    materialized.where("id > 3").release()
    assert all(file.exists() for file in files)
    materialized.release()
    assert not any(file.exists() for file in files)


def test_scratch_scope_releases_only_tables_created_in_scope(spark):
    outer_table = materialize(spark.range(3))
    with scratch_scope():
        files = materialize(spark.range(10)).df.inputFiles()
    assert files and not any(Path(urlparse(uri).path).exists() for uri in files)
    assert outer_table.df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
