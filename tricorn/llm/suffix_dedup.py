"""Remove substrings that occur in an earlier document, using a depth-limited suffix radix sort.

The suffixes of all texts are sorted on their first ``width`` bytes only, most significant digit
first. The groups that remain tied are exactly the duplicate windows. The first passes shuffle by a
signature of the window (see ``suffix_sort``) and the later ones compare the raw bytes, so hash
collisions cannot affect the result.

Each task deduplicates locally before every shuffle. However often a substring occurs, a shard
therefore receives only one copy from each upstream sender.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tricorn.functions.numbers import uniform
from tricorn.llm import texts
from tricorn.llm.suffix_sort import SuffixRuns, SuffixSorter, merge_spans
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import lookup, no_hot_keys
from tricorn.plans.storage import materialize

SHARD_BYTES = 8 * 2**20
MAX_FAN_OUT = 8192
# A signature in about HOT_DOCUMENTS documents is hot; its expected sample count is HOT_MIN_OCCURRENCES.
HOT_DOCUMENTS = 20_000
HOT_MIN_OCCURRENCES = 10
MAX_HOT_SIGNATURES = 1_000_000

# A row holds either serialized runs or a span to remove, packed as ``start << 32 | stop``.
SHUFFLE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "places": pa.binary(),
        "bytes": pa.binary(),
        "doc_id": pa.int64(),
        "span": pa.int64(),
    }
)


def dedup_substrings(
    docs: DataFrame,
    width: int = 50,
    shard_bytes: int = SHARD_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    hot_documents: int = HOT_DOCUMENTS,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to each document.

    A byte of UTF-8 text is removed if it is in a ``width``-byte window that also occurs in a
    document with a smaller id. Windows are matched against the original input and never cross
    document boundaries. Spans are maximal, sorted, half-open ``[start, stop)`` ranges and may split
    a multi-byte character. Null, empty and short texts have nothing removed, and duplicates within
    one text or among rows with the same id are kept. Rows with a null id are excluded from matching
    and left intact.

    The other parameters affect only the execution plan: each shard covers ``shard_bytes`` of text,
    and one shuffle splits it across at most ``max_fan_out`` target shards.
    """
    corpus = docs.select("doc_id", texts.text_bytes().alias("text")).where(
        "doc_id IS NOT NULL"
    )
    total_bytes, hot_signatures = _profile_corpus(corpus, width, hot_documents)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(math.ceil(total_bytes / shard_bytes), n_partitions, 2)
    n_passes = math.ceil(math.log(n_shards, max_fan_out))
    router = _ShardRouter(
        SuffixSorter(width, hot_signatures),
        math.ceil(n_shards ** (1 / n_passes)),
        n_passes,
    )

    schema = from_arrow_schema(SHUFFLE_SCHEMA)
    shuffle_df = corpus.mapInArrow(partial(router.start, shard_bytes), schema)
    for pass_index in range(1, n_passes + 1):
        by_shard = shuffle_df.repartition(n_partitions, "shard").groupBy("shard")
        shuffle_df = by_shard.applyInArrow(
            lambda table, *, n=pass_index: router.forward(n, table), schema
        )
    spans = materialize(shuffle_df.select("doc_id", "span"))

    temp_name = texts.temp_column_name()
    # A document's span count is bounded by its length, and partial aggregation would not help.
    span_lists_df = aggregate(
        spans.df.repartition("doc_id"), ["doc_id"], **{temp_name: "collect_list(span)"}
    )
    joined_df = lookup(docs, spans.derive(span_lists_df), "doc_id", "left", no_hot_keys)
    output_schema = (
        "removed_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept_bytes BINARY"
    )
    inputs = [texts.text_bytes(), F.col(temp_name)]
    return texts.with_arrow_columns(
        joined_df, _remove_spans, inputs, output_schema
    ).drop(temp_name)


@dataclass(frozen=True)
class _ShardRouter:
    """Routes runs to the shard for their signature, one digit per shuffle.

    A shard id has ``passes`` digits. Each shuffle shifts in one digit of the signature and shifts
    out one digit of the source shard id, so shards stay balanced across passes. A retried task may
    batch its runs differently, but retains the same first occurrences.
    """

    sorter: SuffixSorter
    fan_out: int
    passes: int

    def start(
        self, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for data, runs in _split_into_runs(self.sorter, chunk_bytes, batches):
            spans, runs = self.sorter.settle(data, runs)
            source_shard = int(texts.hash_uint64(runs.doc[:1].view(np.uint64)).sum())
            yield from self._send(data, runs, spans, source_shard, 0).to_batches()

    def forward(self, pass_index: int, table: pa.Table) -> pa.Table:
        run_rows = table.filter(table["places"].is_valid())
        span_rows = table.filter(table["places"].is_null()).cast(SHUFFLE_SCHEMA)
        if not run_rows.num_rows:
            return span_rows
        data, runs = self.sorter.unpack(
            run_rows["places"].to_pylist(), run_rows["bytes"].to_pylist()
        )
        spans, runs = self.sorter.settle(data, runs)
        routed_rows = self._send(
            data, runs, spans, table["shard"][0].as_py(), pass_index
        )
        return pa.concat_tables([span_rows, routed_rows])

    def _send(
        self,
        data: np.ndarray,
        runs: SuffixRuns,
        spans: np.ndarray,
        source_shard: int,
        pass_index: int,
    ) -> pa.Table:
        n_shards, (doc_ids, starts, stops) = self.fan_out**self.passes, spans
        span_shards = (texts.hash_uint64(doc_ids.view(np.uint64)) % n_shards).view(
            np.int64
        )
        nulls = pa.nulls(len(doc_ids), pa.binary())
        tables = [
            pa.table(
                [span_shards, nulls, nulls, doc_ids, starts << 32 | stops],
                schema=SHUFFLE_SCHEMA,
            )
        ]
        if pass_index < self.passes:
            digit = (
                texts.hash_uint64(runs.signature)
                // self.fan_out**pass_index
                % self.fan_out
            )
            payloads = self.sorter.pack(
                data, runs, source_shard * self.fan_out % n_shards + digit
            )
            records = [dict(zip(SHUFFLE_SCHEMA.names, payload)) for payload in payloads]
            tables.append(pa.Table.from_pylist(records, SHUFFLE_SCHEMA))
        return pa.concat_tables(tables)


def _split_into_runs(
    sorter: SuffixSorter, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, SuffixRuns]]:
    for batch in batches:
        for chunk in texts.chunk_slices(texts.byte_sizes(batch["text"]), chunk_bytes):
            yield sorter.cut(
                batch["doc_id"][chunk].to_numpy().astype(np.int64), batch["text"][chunk]
            )


def _profile_corpus(
    corpus: DataFrame, width: int, hot_documents: int
) -> tuple[int, np.ndarray]:
    """Return the total text size in bytes and the hot signatures estimated from a sample."""

    def extract_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, runs in _split_into_runs(
            SuffixSorter(width), texts.CHUNK_BYTES, batches
        ):
            yield pa.record_batch(
                {"doc_id": runs.doc, "signature": runs.signature.view(np.int64)}
            )

    observation = Observation()
    observed_df = corpus.observe(
        observation, F.sum(F.octet_length("text")).alias("bytes")
    )
    sample_rate = HOT_MIN_OCCURRENCES / hot_documents
    sample = materialize(observed_df.where(f"{uniform(0, 'doc_id')} < {sample_rate}D"))
    hot_signatures = np.zeros(0, np.uint64)
    if sample.rows >= HOT_MIN_OCCURRENCES:
        signatures_df = sample.df.mapInArrow(
            extract_signatures, "doc_id BIGINT, signature BIGINT"
        ).distinct()
        frequent_df = (
            signatures_df.groupBy("signature")
            .count()
            .where(f"count >= {HOT_MIN_OCCURRENCES}")
        )
        top_signatures = (
            frequent_df.orderBy(F.desc("count")).limit(MAX_HOT_SIGNATURES).toArrow()
        )
        hot_signatures = top_signatures["signature"].to_numpy().view(np.uint64)
    sample.release()
    return observation.get["bytes"] or 0, hot_signatures


def _remove_spans(contents: pa.Array, packed_spans: pa.ListArray) -> list:
    flat_spans = packed_spans.flatten().to_numpy()
    parent_indices = packed_spans.value_parent_indices().to_numpy()
    doc_indices, starts, stops = merge_spans(
        parent_indices, flat_spans >> 32, flat_spans & 0xFFFFFFFF
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(contents) + 1)).astype(
        np.int32
    )
    kept_bytes = [
        b"".join(text[a:b] for a, b in zip([0, *stops[i:j]], [*starts[i:j], None]))
        for text, i, j in zip(contents.to_pylist(), offsets, offsets[1:])
    ]
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return [pa.ListArray.from_arrays(offsets, spans), kept_bytes]
