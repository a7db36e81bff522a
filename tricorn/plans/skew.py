"""Skew-aware joins, partitioning and ranking.

A join side is broadcast only if its measured size is under ``spark.tricorn.broadcastBytes``.
Otherwise a shuffle join is used, and hot keys are salted to spread their rows across tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampType

from tricorn.plans.storage import MaterializedTable

BROADCAST_BYTES = "spark.tricorn.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
MAX_SALT_BUCKETS = 10_000
SAMPLE_RATE = 0.02
MIN_SAMPLED_ROWS = 10
ROWS_PER_TASK = 2_000_000

Keys = str | Sequence[str]
# Maps the hash of each hot key to its number of salt buckets.
HotKeyBuckets = dict[int, int]


def lookup(
    rows: DataFrame | MaterializedTable,
    table: MaterializedTable,
    on: Keys,
    how: str = "inner",
    hot: Callable[[], HotKeyBuckets] | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with few rows per key.

    ``how`` is an inner, left, semi or anti join. ``hot`` supplies the hot keys when the caller
    has a cheaper way to find them than sampling ``rows``.
    """
    keys = _as_list(on)
    if fits_broadcast(table):
        return _as_dataframe(rows).join(F.broadcast(table.df), keys, how)
    hot_buckets = hot() if hot else hot_keys(rows, keys)
    rows = _as_dataframe(rows)
    if not hot_buckets:
        return rows.join(table.df.hint(_shuffle_join_hint(table)), keys, how)
    replicated_df = _replicate_across_salts(table.df, keys, hot_buckets, "_slice").hint(
        _shuffle_join_hint(table)
    )
    return (
        _add_salt(rows, keys, hot_buckets, "_slice")
        .join(replicated_df, [*keys, "_slice"], how)
        .drop("_slice")
    )


def skew_inner_join(probes: MaterializedTable, rows: DataFrame, on: Keys) -> DataFrame:
    """Inner join two inputs that may both have duplicate and skewed keys.

    If ``probes`` is small enough it is broadcast, so ``rows`` is scanned but never shuffled.
    """
    keys = _as_list(on)
    if fits_broadcast(probes):
        return rows.join(F.broadcast(probes.df), keys)
    hot_left = hot_keys(rows, keys)
    hot_right = hot_keys(probes.df, keys)
    left, right, salt_cols = _salt_both_sides(
        rows, probes.df, keys, hot_left, hot_right
    )
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)


def self_semi_join(rows: DataFrame, on: Keys, condition: str) -> DataFrame:
    """Return each row ``a`` for which a row ``b`` with the same key meets a SQL ``condition``.

    The semi join stops at a row's first match instead of producing all pairs. Rows with a hot key
    may be returned more than once.
    """
    keys, hot = _as_list(on), hot_keys(rows, on)
    left, right, salt_cols = _salt_both_sides(rows, rows, keys, hot, hot)
    join_condition = " AND ".join(
        [*(f"a.{key} = b.{key}" for key in [*keys, *salt_cols]), f"({condition})"]
    )
    return (
        left.alias("a")
        .join(right.hint("merge").alias("b"), F.expr(join_condition), "semi")
        .drop(*salt_cols)
    )


def spread(
    rows: DataFrame, on: Keys, hot: HotKeyBuckets, num_partitions: int
) -> DataFrame:
    """Repartition by key, salting hot keys to spread their rows across partitions."""
    keys = _as_list(on)
    return (
        _add_salt(rows, keys, hot, "_slice")
        .repartition(num_partitions, *keys, "_slice")
        .drop("_slice")
    )


def salt_by_column_sql(column: str, on: Keys, hot: HotKeyBuckets) -> str:
    """Return SQL for a salt that is hashed from ``column`` for hot keys and is 0 otherwise."""
    return f"pmod(hash({column}), {_salt_bucket_count_sql(_as_list(on), hot)})"


def top_n_per_group(
    rows: DataFrame, on: Keys, order_by: str, limit: int | str
) -> DataFrame:
    """Return the top ``limit`` rows per group by a SQL ordering, ranked from 1 in ``place``.

    ``limit`` is a number, or an expression that is constant within a group. Spark applies a
    small literal limit before the shuffle. Any other limit is first applied per salt bucket.
    """
    keys = ", ".join(_as_list(on))

    def rank_and_limit(df: DataFrame, partition_by: str) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
        return df.selectExpr("*", rank_sql).where(f"place <= {limit}")

    conf = rows.sparkSession.conf
    pushdown_threshold = int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
    if isinstance(limit, str) or limit > pushdown_threshold:
        salt_sql = _row_salt_sql(rows, salt_bucket_count(rows.sparkSession))
        rows = rows.selectExpr("*", f"{salt_sql} AS _slice")
        rows = rank_and_limit(rows, f"{keys}, _slice").drop("place", "_slice")
    return rank_and_limit(rows, keys)


def hot_keys(rows: DataFrame | MaterializedTable, on: Keys) -> HotKeyBuckets:
    """Find the keys that hold more than one salt bucket's share of a sample of the rows.

    The number of hot keys cannot exceed the number of salt buckets. None are returned for a
    materialized table that is too small to sample reliably.
    """
    if (
        isinstance(rows, MaterializedTable)
        and rows.rows * SAMPLE_RATE < 10 * MIN_SAMPLED_ROWS
    ):
        return {}
    spark = _as_dataframe(rows).sparkSession
    sample_df = (
        _as_dataframe(rows)
        .selectExpr(f"{key_hash_sql(on)} AS key")
        .sample(SAMPLE_RATE, seed=0)
    )
    counts_df = sample_df.rollup("key").count().where(f"count >= {MIN_SAMPLED_ROWS}")
    top_counts = dict(
        counts_df.orderBy(F.desc("count")).limit(salt_bucket_count(spark) + 1).collect()
    )
    total = top_counts.pop(None, 0)
    return allocate_salt_buckets(spark, top_counts, total)


def allocate_salt_buckets(
    spark: SparkSession, counts: dict[int, int], total: int
) -> HotKeyBuckets:
    """Allocate salt buckets to each hot key in proportion to its share of ``total``.

    Bucket counts are rounded up to a power of two and capped at ``salt_bucket_count``.
    """
    max_buckets = salt_bucket_count(spark)
    return {
        key: min(
            2 ** math.ceil(math.log2(2 * max_buckets * count / total)), max_buckets
        )
        for key, count in sorted(counts.items())
        if count * max_buckets > total
    }


def no_hot_keys() -> HotKeyBuckets:
    """Return no hot keys, to skip sampling when keys are known to be unique."""
    return {}


def key_hash_sql(on: Keys) -> str:
    """Return SQL for the hash that identifies a hot key."""
    return f"xxhash64({', '.join(_as_list(on))})"


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the maximum salt buckets per key: enough to reach every shuffle partition."""
    return min(4 * _shuffle_partitions(spark), MAX_SALT_BUCKETS)


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the partition count for a compute-heavy step: one per core, more for large inputs."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def fits_broadcast(table: MaterializedTable) -> bool:
    """Return whether the table fits the broadcast limit, and Spark's own threshold if set."""
    spark = table.df.sparkSession
    limits = [_broadcast_limit(spark)]
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None):
        limits.append(spark._jconf.autoBroadcastJoinThreshold())
    return table.size <= min(limits)


def _shuffle_join_hint(table: MaterializedTable) -> str:
    """Choose a shuffle hash join, which avoids a sort, if each partition fits the broadcast limit.

    Otherwise fall back to a sort-merge join, which is slower but can spill to disk.
    """
    spark = table.df.sparkSession
    fits_in_memory = table.size <= _broadcast_limit(spark) * _shuffle_partitions(spark)
    return "shuffle_hash" if fits_in_memory else "merge"


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_both_sides(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    hot_left: HotKeyBuckets,
    hot_right: HotKeyBuckets,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both salted sides and the salt columns that join each matching pair exactly once."""
    salt_cols = []
    if hot_left:
        left = _add_salt(left, keys, hot_left, "_left")
        right = _replicate_across_salts(right, keys, hot_left, "_left")
        salt_cols.append("_left")
    if hot_right:
        left = _replicate_across_salts(left, keys, hot_right, "_right")
        right = _add_salt(right, keys, hot_right, "_right")
        salt_cols.append("_right")
    return left, right, salt_cols


def _add_salt(
    rows: DataFrame, keys: list[str], hot: HotKeyBuckets, salt_col: str
) -> DataFrame:
    return rows.selectExpr(
        "*", f"{_row_salt_sql(rows, _salt_bucket_count_sql(keys, hot))} AS {salt_col}"
    )


def _replicate_across_salts(
    rows: DataFrame, keys: list[str], hot: HotKeyBuckets, salt_col: str
) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"explode(sequence(0, {_salt_bucket_count_sql(keys, hot)} - 1)) AS {salt_col}",
    )


def _row_salt_sql(rows: DataFrame, num_buckets: int | str) -> str:
    """Return SQL for a per-row salt that is deterministic across task retries.

    The input partition id is hashed so that duplicate rows are spread too. Floating-point
    columns are excluded, since a recomputed sum can differ in its last bit.
    """
    stable_types = (IntegralType, StringType, TimestampType)
    columns = [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, stable_types)
    ]
    hash_inputs = ", ".join([*columns, "spark_partition_id()"])
    return f"pmod(hash({hash_inputs}), {num_buckets})"


def _salt_bucket_count_sql(keys: list[str], hot: HotKeyBuckets) -> str:
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, num_buckets in hot.items():
        hashes_by_bucket_count[num_buckets].append(f"{key_hash}L")
    hash_sql = key_hash_sql(keys)
    cases = [
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_bucket_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"


def _as_dataframe(rows: DataFrame | MaterializedTable) -> DataFrame:
    return rows.df if isinstance(rows, MaterializedTable) else rows


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
