"""Small DataFrame transformations shared across operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.functions.pairs import slice_after
from tricorn.plans.storage import MaterializedTable, materialize

# monotonically_increasing_id uses this many low bits for the row; the partition id is above them.
ROW_BITS = 33
ROWS_PER_TRAINING_TASK = 100_000
MIN_TRAINING_TASKS = 4


def aggregate(
    rows: DataFrame, group_cols: Iterable[str], **agg_exprs: str
) -> DataFrame:
    """Group by ``group_cols`` and compute one named SQL aggregate per keyword argument."""
    return rows.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by an aggregation can replace an outer join, and partially aggregates hot
    keys before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_groups(rows: DataFrame, column: str, values: Iterable[int | str]) -> DataFrame:
    """Add an otherwise null row per value, so that grouping by ``column`` includes every value."""
    labels = F.explode(F.lit(list(values))).alias(column)
    return union_by_name(
        rows, rows.sparkSession.range(1, numPartitions=1).select(labels)
    )


def explode_pairs(
    rows: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a bounded-length array into pairs, with the earlier element in ``first_col``."""
    other_cols = [column for column in rows.columns if column != array_col]
    exploded_df = rows.selectExpr("*", f"posexplode({array_col}) AS (_at, {first_col})")
    return exploded_df.selectExpr(
        *other_cols,
        first_col,
        f"explode({slice_after(array_col, '_at')}) AS {second_col}",
    )


def repartition_deterministically(
    table: MaterializedTable, key_cols: list[str]
) -> DataFrame:
    """Repartition and sort rows so that their layout depends only on the unique key ``key_cols``.

    Seeded ML algorithms sample by partition and row position, so they need a deterministic layout
    to be reproducible.
    """
    num_partitions = max(table.rows // ROWS_PER_TRAINING_TASK, MIN_TRAINING_TASKS)
    return table.df.repartition(num_partitions, *key_cols).sortWithinPartitions(
        *key_cols
    )


def add_row_index(rows: DataFrame, order_by: list[str], index_col: str) -> DataFrame:
    """Add a zero-based row index in the given order, without a single-partition sort.

    Rows are numbered within the partitions of a distributed sort; only one count per partition
    is collected, to compute the partition offsets.
    """
    sorted_table = materialize(
        rows.orderBy(*order_by).withColumn("_mark", F.monotonically_increasing_id())
    )
    partition_sql = f"CAST(shiftright(_mark, {ROW_BITS}) AS INT)"
    partition_sizes = dict(
        sorted_table.df.groupBy(F.expr(partition_sql)).count().collect()
    )
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}]"
    )
    return sorted_table.df.selectExpr(
        *rows.columns, f"{offset_sql} + (_mark & {2**ROW_BITS - 1}) AS {index_col}"
    )
