"""Versioned Parquet tables that make jobs idempotent.

Each version is a new subfolder, which becomes visible only once Spark has marked it as complete.
Writing an existing version is a no-op, and files are never modified or deleted. A job that
reads ``before=n`` and writes version ``n`` can therefore be rerun safely.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from tricorn.plans.rows import aggregate
from tricorn.plans.skew import lookup, no_hot_keys
from tricorn.plans.storage import (
    SUCCESS_MARKER_OPTION,
    MaterializedTable,
    is_complete,
    list_folder,
)

VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(changes|snapshot)-[0-9a-f]+")
COMPACTION_INTERVAL = 32
MAX_RANGES = 64
MAX_LISTED_VALUES = 10_000
METADATA_FIELDS = [
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
]


def build_pruning_filter(batch: MaterializedTable, *columns: str) -> Column:
    """Build a range filter that covers all of a batch's values in the given integer columns.

    On a table sorted by these columns, this lets Parquet skip the pages between ranges. Ranges
    are split at the widest gaps; a large batch falls back to one min/max range per column.
    """
    if batch.rows > MAX_LISTED_VALUES:
        bounds_template, max_ranges = "array_compact(array(min({0}), max({0})))", 1
        column_values = batch.df.selectExpr(
            *map(bounds_template.format, columns)
        ).first()
    else:
        rows, max_ranges = batch.df.select(*columns).collect(), MAX_RANGES
        column_values = [
            sorted({row[column] for row in rows} - {None}) for column in columns
        ]
    return F.expr(
        " AND ".join(
            _range_filter_sql(*pair, max_ranges) for pair in zip(columns, column_values)
        )
    )


def _range_filter_sql(column: str, values: list[int], max_ranges: int) -> str:
    gap_indices = sorted(range(1, len(values)), key=lambda i: values[i - 1] - values[i])
    boundaries = (
        [0, *sorted(gap_indices[: max_ranges - 1]), len(values)] if values else []
    )
    ranges = [
        f"{column} BETWEEN {values[i]}L AND {values[j - 1]}L"
        for i, j in pairwise(boundaries)
    ]
    return f"({' OR '.join(ranges) or 'false'})"


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class VersionedTable:
    """A versioned Parquet table that supports a single writer at a time.

    A version is either a full snapshot or a delta of changed rows, so a small batch never
    rewrites a large table. With a ``key``, deltas upsert or delete rows and are compacted into
    a snapshot every ``compact_every`` deltas. Without one, deltas are append-only and never
    compacted. Rows are sorted by ``order``, which defaults to the key; see ``build_pruning_filter``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        compact_every: int = COMPACTION_INTERVAL,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.order = list(order or key)
        self.compact_every = compact_every
        self._fields = StructType.fromDDL(schema)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._commits()
        return commits[0].version if commits else None

    def has(self, version: int) -> bool:
        """Return whether the latest committed version is at least ``version``."""
        latest = self.latest_version()
        return latest is not None and latest >= version

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as a full snapshot of the table."""
        if not self.has(version):
            self._write(rows, version, "snapshot")

    def append(self, rows: DataFrame, version: int) -> None:
        """Append rows to a table without a key."""
        self.upsert(rows, version)

    def upsert(self, rows: DataFrame, version: int, delete_if: str = "false") -> None:
        """Upsert rows by key, deleting those that match ``delete_if``."""
        if self.has(version):
            return
        metadata_exprs = (f"{version}L AS _version", f"{delete_if} AS _deleted")
        self._write(rows, version, "changes", *metadata_exprs)
        if (
            self.key
            and sum(not c.is_snapshot for c in self._commits()) >= self.compact_every
        ):
            self._write(self.read(), version, "snapshot")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version."""
        commits = self._commits(before)
        delta_commits = [commit for commit in commits if not commit.is_snapshot]
        if not self.key or not delta_commits:
            return self._scan(commits).select(*self._fields.names)
        snapshot = self._scan(commits[len(delta_commits) :])
        changes = self._scan(delta_commits)
        unchanged = snapshot.join(changes.select(*self.key), self.key, "left_anti")
        return unchanged.select(*self._fields.names).unionByName(self._newest(changes))

    def rows_for(
        self, lookup_keys: MaterializedTable, before: int | None = None, since: int = 0
    ) -> DataFrame:
        """Return the rows matching the distinct ``lookup_keys``, pruning unrelated pages.

        If all of them were written in version ``since`` or later, pass it to skip older versions.
        """
        commits = [
            commit for commit in self._commits(before) if commit.version >= since
        ]
        history = self._scan(commits)
        keys = lookup_keys.select(*self.key)
        if integer_columns := [
            k for k in self.key if isinstance(self._fields[k].dataType, IntegralType)
        ]:
            history = history.where(build_pruning_filter(keys, *integer_columns))
        return self._newest(lookup(history, keys, self.key, "left_semi", no_hot_keys))

    def written_keys(self, before: int | None = None, where: str = "true") -> DataFrame:
        """Return all current keys with a plain scan, which may include duplicates and deleted keys.

        ``where`` filters the scan, so it may also return keys that matched only in an older version.
        """
        return self._scan(self._commits(before)).where(where).select(*self.key)

    def superseded(self, before: int) -> list[str]:
        """List the folders that reads from ``before`` onward do not need, for the caller to delete.

        Version 0 is always retained because jobs compare against their initial state.
        """
        oldest_needed = min(
            (commit.version for commit in self._commits(before)), default=0
        )
        matches = map(
            VERSION_FOLDER_PATTERN.fullmatch, list_folder(self.spark, self.path)
        )
        return [
            f"{self.path}/{match[0]}"
            for match in matches
            if match and 0 < int(match[1]) < oldest_needed
        ]

    def _newest(self, history: DataFrame) -> DataFrame:
        """Return the latest row per key unless it is a tombstone. Snapshot rows have null metadata."""
        value_columns = [
            name for name in [*self._fields.names, "_deleted"] if name not in self.key
        ]
        latest_exprs = {
            name: f"max_by({name}, coalesce(_version, -1))" for name in value_columns
        }
        latest = aggregate(history, self.key, **latest_exprs)
        return latest.where("_deleted IS NOT TRUE").select(*self._fields.names)

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """List completed commits, newest first, up to and including the latest snapshot."""
        commits = []
        for name in reversed(list_folder(self.spark, self.path)):
            match = VERSION_FOLDER_PATTERN.fullmatch(name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if is_complete(self.spark, f"{self.path}/{name}"):
                commit = _Commit(
                    int(match[1]), match[2] == "snapshot", f"{self.path}/{name}"
                )
                commits.append(commit)
                if commit.is_snapshot:
                    break
        return commits

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        read_schema = StructType([*self._fields, *METADATA_FIELDS])
        if commits:
            return self.spark.read.schema(read_schema).parquet(
                *(commit.path for commit in commits)
            )
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in read_schema
        ]
        return self.spark.range(1).selectExpr(*null_exprs).where("false")

    def _write(
        self, rows: DataFrame, version: int, kind: str, *metadata_exprs: str
    ) -> None:
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._fields
        ]
        rows = rows.selectExpr(*cast_exprs, *metadata_exprs)
        if self.order:
            rows = (rows.sort if kind == "snapshot" else rows.sortWithinPartitions)(
                self.order
            )
        writer = rows.write.option(SUCCESS_MARKER_OPTION, "true")
        writer.parquet(f"{self.path}/v{version:010d}-{kind}-{uuid.uuid4().hex[:8]}")
