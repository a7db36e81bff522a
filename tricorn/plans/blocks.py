"""Block-partitioned NumPy processing, with one block per task.

A row of two ids takes about 11 bytes in a shuffle. Sent as compressed arrays, one *message* per
destination block, it takes about 4.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BLOCK = 2_000_000
# Smaller blocks do not justify the overhead of a separate task.
MIN_ROWS_PER_BLOCK = 20_000
PARCELS_PER_BATCH = 16
PARCELS = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "kind": pa.string(),
        "dtype": pa.string(),
        "width": pa.int32(),
        "length": pa.int32(),
        "rising": pa.int32(),
        "data": pa.binary(),
    }
)


class Inbox:
    """The messages received by one block, sorted by sender."""

    def __init__(self, parts: Iterable[pa.Table | pa.RecordBatch]):
        rows = (row for part in parts for row in part.to_pylist())
        self.parcels = sorted(rows, key=lambda row: row["sender"])
        self.block = self.parcels[0]["block"] if self.parcels else None

    def of(self, kind: str) -> list[dict]:
        """Return the messages of the given kind without decoding them."""
        return [row for row in self.parcels if row["kind"] == kind]

    def columns(self, kind: str, width: int = 1) -> np.ndarray:
        """Decode the messages of the given kind and concatenate them into ``width`` columns."""
        return np.hstack(
            [unpack(row) for row in self.of(kind)] or [np.empty((width, 0), np.int64)]
        )

    def rows(self, width: int) -> np.ndarray:
        """Merge the rows sent by ``deal``, in the format returned by ``distinct``."""
        return merge_counts(map(unpack, self.of("rows")), width)

    def senders(self, kind: str) -> np.ndarray:
        """Return the sender of each entry in ``columns``."""
        messages = self.of(kind)
        senders = np.array([row["sender"] for row in messages], np.int32)
        return senders.repeat([row["length"] for row in messages])


def block_count(
    spark: SparkSession, rows: int, rows_per_block: int | None = None
) -> int:
    """Return the number of blocks: one per core given enough rows, and more for larger inputs."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_BLOCK)
    return max(1, parallelism, math.ceil(rows / (rows_per_block or ROWS_PER_BLOCK)))


def deal(rows: DataFrame, blocks: int, place: Callable | None = None) -> DataFrame:
    """Encode each task's distinct rows as ``rows`` messages, with counts as the last column.

    All columns must be non-null integers. ``place`` is the partitioner that maps a row's first
    column to its block, and defaults to ``home``.
    """

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for table in _coalesce_batches(batches):
            counted = distinct([column.to_numpy() for column in table.columns])
            yield from scatter(
                "rows", (place or home)(counted[0], blocks), counted, rising=1
            )

    return rows.mapInArrow(
        lambda batches: _to_record_batches(build_messages(batches)),
        from_arrow_schema(PARCELS),
    )


def run_superstep(
    messages: DataFrame,
    blocks: int,
    kernel: Callable,
    static_messages: DataFrame | None = None,
) -> DataFrame:
    """Run ``kernel`` on each block's ``Inbox`` and return the messages it yields.

    The inbox also includes ``static_messages``, which are not reshuffled if they were cached
    after ``partition_by_block``.
    """
    partitioned_df = partition_by_block(messages, blocks)
    schema = from_arrow_schema(PARCELS)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            kernel(inbox) if (inbox := Inbox(batches)).parcels else []
        )

    def process_cogroup(static: pa.Table, incoming: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(kernel(Inbox([static, incoming]))), PARCELS)

    if static_messages is None:
        return partitioned_df.mapInArrow(process_partition, schema)
    static_df = static_messages.selectExpr(
        *(f"{name} AS {name}" for name in PARCELS.names)
    )
    return (
        static_df.groupBy("block")
        .cogroup(partitioned_df.groupBy("block"))
        .applyInArrow(process_cogroup, schema)
    )


def map_blocks_to_rows(
    messages: DataFrame, blocks: int, kernel: Callable, schema: str
) -> DataFrame:
    """Build a DataFrame from the dict of columns ``kernel`` returns for each block's ``Inbox``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (inbox := Inbox(batches)).parcels:
            yield from pa.table(kernel(inbox)).to_batches(max_chunksize=100_000)

    return partition_by_block(messages, blocks).mapInArrow(process_partition, schema)


def count_occurrences(
    rows: DataFrame, blocks: int, name: str, least: int = 1
) -> DataFrame:
    """Return the distinct integer rows that occur ``least`` or more times, with their counts."""
    names = [*rows.columns, name]

    def filter_by_count(inbox: Inbox) -> dict:
        counted = inbox.rows(len(names) - 1)
        return dict(zip(names, counted.compress(counted[-1] >= least, axis=1)))

    schema = ", ".join(f"`{column}` BIGINT" for column in names)
    return map_blocks_to_rows(deal(rows, blocks), blocks, filter_by_count, schema)


def collect_summaries(messages: DataFrame) -> np.ndarray:
    """Collect the columns of the ``summary`` messages, which hold a few numbers per block."""
    return Inbox([messages.where("kind = 'summary'").toArrow()]).columns("summary")


def partition_by_block(messages: DataFrame, blocks: int) -> DataFrame:
    """Repartition messages into one partition per block."""
    return messages.repartitionById(blocks, "block")


def home(ids: np.ndarray, blocks: int) -> np.ndarray:
    """Assign each id to a block by hash partitioning."""
    return (pd.util.hash_array(ids) % np.uint64(blocks)).astype(
        np.min_scalar_type(blocks)
    )


def distinct(
    columns: Sequence[np.ndarray], copies: np.ndarray | None = None
) -> np.ndarray:
    """Deduplicate and sort rows in ascending order, appending a column of summed counts."""
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes, uniques = pd.factorize(column, sort=True)
        if key.max(initial=0) >= 2**31:
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(uniques) + codes
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    counts = np.add.reduceat(
        np.ones_like(key) if copies is None else copies[order], starts
    )
    return np.array([*(column[order[starts]] for column in columns), counts], np.int64)


def merge_counts(parts: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Merge partial ``distinct`` results, summing the counts of duplicate rows incrementally."""

    def merge(arrays: list[np.ndarray]) -> np.ndarray:
        *columns, counts = np.hstack(arrays)
        return distinct(columns, counts)

    buffer = [np.empty((width + 1, 0), np.int64)]
    pending_rows = 0
    for part in parts:
        if pending_rows >= 2 * ROWS_PER_BLOCK:
            buffer, pending_rows = [merge(buffer)], 0
        buffer.append(part)
        pending_rows += part.shape[1]
    return merge(buffer)


def make_message(
    kind: str,
    block: int,
    columns: Sequence[np.ndarray],
    sender: int = 0,
    rising: int = 0,
) -> dict:
    """Encode columns of the same dtype as a compressed message for a block.

    The first ``rising`` columns are delta-encoded and should mostly increase in small steps.
    """
    values = np.array(columns, order="C")
    if rising:
        deltas = np.diff(values[:rising], prepend=values.dtype.type(0))
        # Zigzag-encode the deltas so that small negative values also have leading zeros.
        values[:rising] = (deltas << 1) ^ (deltas >> 8 * values.itemsize - 1)
    # Split into byte planes: bytes of equal significance are similar and compress best together.
    planes = values.reshape(-1, 1).view(np.uint8).T.copy()
    data = pa.compress(planes.tobytes(), "zstd", asbytes=True)
    fields = (int(block), sender, kind, values.dtype.str, *values.shape, rising, data)
    return dict(zip(PARCELS.names, fields))


def unpack(row: dict) -> np.ndarray:
    """Decode a message into its columns."""
    values = np.empty((row["width"], row["length"]), row["dtype"])
    num_delta_cols = row["rising"]
    planes = np.frombuffer(pa.decompress(row["data"], values.nbytes, "zstd"), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(values.itemsize, -1)):
        values.reshape(-1, 1).view(np.uint8)[:, byte_index] = plane
    if num_delta_cols:
        magnitudes = (values[:num_delta_cols].view(f"u{values.itemsize}") >> 1).view(
            values.dtype
        )
        values[:num_delta_cols] = np.cumsum(
            magnitudes ^ -(values[:num_delta_cols] & 1), axis=1, dtype=values.dtype
        )
    return values


def scatter(
    kind: str,
    targets: np.ndarray,
    columns: Sequence[np.ndarray],
    sender: int = 0,
    rising: int = 0,
) -> Iterator[dict]:
    """Yield one message per target block, preserving the input order of its entries."""
    order = np.argsort(targets, kind="stable")
    columns = np.asarray(columns)
    for indices in np.split(order, np.flatnonzero(np.diff(targets[order])) + 1):
        if indices.size:
            yield make_message(
                kind, targets[indices[0]], columns.take(indices, axis=1), sender, rising
            )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + batch.num_rows) >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _to_record_batches(messages: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for batch in batched(messages, PARCELS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), PARCELS)
