"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates the lineage, survives executor loss and has a measured size, which
determines whether it can be broadcast.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

log = logging.getLogger(__name__)

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROW_OVERHEAD_BYTES = 32
# Write option for the _SUCCESS marker that ``is_complete`` checks; some clusters disable it.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Scratch files are short-lived, so dictionary encoding and success markers are not worth the cost.
SCRATCH_OPTIONS = {"parquet.enable.dictionary": "false", SUCCESS_MARKER_OPTION: "false"}
# Ids have many unused bits, which the default codec compresses poorly.
INTEGER_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_tables: ContextVar[list[MaterializedTable]] = ContextVar("made_in_scope")


@dataclass(frozen=True)
class MaterializedTable:
    """A table in storage. ``rows`` and ``size`` (bytes in memory) are upper bounds for ``df``."""

    df: DataFrame
    rows: int
    size: int
    stats: dict[str, Any]
    _folder: str | None = None

    def derive(self, df: DataFrame, growth: int = 1) -> MaterializedTable:
        """Propagate this table's bounds to ``df``, which is at most ``growth`` times as large."""
        return replace(
            self, df=df, rows=self.rows * growth, size=self.size * growth, _folder=None
        )

    def select(self, *columns: str) -> MaterializedTable:
        """Select or rename columns."""
        return self.derive(self.df.selectExpr(*columns))

    def keyed_as(self, key: str, name: str) -> MaterializedTable:
        """Rename the column ``key`` to ``name``, and each other column ``x`` to ``name_x``."""
        names = [
            name if column == key else f"{name}_{column}" for column in self.df.columns
        ]
        return self.derive(self.df.toDF(*names))

    def where(self, condition: str) -> MaterializedTable:
        """Filter rows by a SQL condition."""
        return self.derive(self.df.where(condition))

    def release(self) -> None:
        """Delete the files that ``materialize`` wrote. Call only once no plan reads them."""
        if self._folder:
            fs, path = get_file_system(self.df.sparkSession.sparkContext, self._folder)
            fs.delete(path, True)


def materialize(
    df: DataFrame,
    read_with: SparkSession | None = None,
    *,
    compact: bool = False,
    **stats: str,
) -> MaterializedTable:
    """Write ``df`` to shared storage and collect its statistics in the same pass.

    Each keyword names a SQL aggregate whose value is returned in ``MaterializedTable.stats``. The
    files remain until they are released or the application ends; upstream shuffle files are
    cleaned up immediately. ``read_with`` reads the table back in another session. ``compact``
    spends more time on compression, for large, long-lived tables.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    size_exprs = [
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    base_stats = {
        "rows": "count(*)",
        "size": f"sum({ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)})",
    }
    observation = Observation()
    metrics = [
        F.expr(f"{sql} AS `{name}`") for name, sql in {**base_stats, **stats}.items()
    ]
    all_integral = all(_has_integral_values(field.dataType) for field in df.schema)
    options = SCRATCH_OPTIONS | (
        INTEGER_WRITE_OPTIONS if all_integral or compact else {}
    )
    with _shuffle_cleanup(spark):
        df.observe(observation, *metrics).write.options(**options).parquet(path)
    observed = observation.get
    materialized_df = (read_with or spark).read.schema(df.schema).parquet(path)
    table = MaterializedTable(
        materialized_df, observed.pop("rows"), observed.pop("size") or 0, observed, path
    )
    _scoped_tables.get([]).append(table)
    return table


@contextmanager
def scratch_scope() -> Iterator[Callable[[MaterializedTable], MaterializedTable]]:
    """Release all tables materialized in the scope on exit, as long-running streams require.

    Yields a function that retains a table by moving it to the enclosing scope.
    """
    tables: list[MaterializedTable] = []
    parent_tables = _scoped_tables.get([])

    def retain(table: MaterializedTable) -> MaterializedTable:
        tables[:] = [other for other in tables if other is not table]
        parent_tables.append(table)
        return table

    token = _scoped_tables.set(tables)
    try:
        yield retain
    finally:
        _scoped_tables.reset(token)
        for scoped_table in tables:
            scoped_table.release()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage that is deleted when the application ends."""
    return f"{_scratch_root(spark.sparkContext, get_shared_root(spark))}/{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage for output that outlives the application."""
    path = f"{get_shared_root(spark)}/tricorn-output/{name}-{uuid.uuid4().hex[:12]}"
    log.info("Writing %s to %s", name, path)
    return path


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on exit.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share.")
    return _scratch_root(spark.sparkContext, Path(tempfile.gettempdir()).as_uri())


def get_file_system(sc: SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark.sparkContext, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    fs, marker = get_file_system(spark.sparkContext, f"{path}/_SUCCESS")
    return fs.exists(marker)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files.

    Spark otherwise keeps a query's shuffle files until its plan is garbage-collected.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_ENABLED)
    spark.conf.set(SHUFFLE_CLEANUP_ENABLED, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_ENABLED, previous_value)


@cache
def _scratch_root(sc: SparkContext, root: str) -> str:
    """Create a per-application scratch directory that is deleted on exit."""
    scratch_dir = f"{root}/tricorn-scratch-{uuid.uuid4().hex}"
    fs, path = get_file_system(sc, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def _has_integral_values(data_type: DataType) -> bool:
    return isinstance(
        data_type.elementType if isinstance(data_type, ArrayType) else data_type,
        IntegralType,
    )


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size in bytes within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(_byte_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("element", data_type.elementType)
        if "element" in element_size_sql:
            return f"24 + coalesce(aggregate({expr}, 0L, (n, element) -> n + {element_size_sql}), 0)"
        return f"24 + CAST(greatest(size({expr}), 0) AS BIGINT) * ({element_size_sql})"
    return "8"
