"""Test substring deduplication against a brute-force index of every sliding window."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tricorn.llm.suffix_dedup import dedup_substrings
from tricorn.llm.suffix_sort import SuffixSorter


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return the document ID, removed spans and kept bytes for each row."""
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(data[offset : offset + width], doc_id)
                < doc_id
            ):
                removal_mask[offset : offset + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(["a" * 9, "ab" * 4, "é", "\0", "xyz"]), max_size=25),
        min_size=1,
    )
)
def test_suffix_sort_matches_brute_force_on_repetitive_texts(parts):
    texts = ["".join(text) for text in parts]
    sorter = SuffixSorter(20)
    data, runs = sorter.cut(np.arange(len(texts)), pa.array(texts).cast(pa.binary()))
    expected = [
        (i, *span)
        for i, spans, _ in brute_force_dedup([*enumerate(texts)], 20)
        for span in spans
    ]
    assert list(zip(*sorter.settle(data, runs)[0])) == expected
    if messages := list(sorter.pack(data, runs, runs.signature % 3)):
        _, positions, payloads = zip(*messages)
        assert (
            list(zip(*sorter.settle(*sorter.unpack(positions, payloads))[0]))
            == expected
        )


def test_hot_signature_handling_reduces_skew():
    rng = random.Random(0)
    phrase = "this very common phrase is in every text"
    texts = pa.array(
        [
            f"{generate_text(rng, 20)}{phrase}{generate_text(rng, 20)}".encode()
            for _ in range(500)
        ]
    )

    def count_runs_by_signature(sorter: SuffixSorter) -> Counter:
        return Counter(sorter.settle(*sorter.cut(np.arange(500), texts))[1].signature)

    hot_signatures = np.array(
        [
            signature
            for signature, n in count_runs_by_signature(SuffixSorter(50)).items()
            if n > 20
        ]
    )
    assert max(count_runs_by_signature(SuffixSorter(50)).values()) > 300
    assert max(count_runs_by_signature(SuffixSorter(50, hot_signatures)).values()) <= 20


@pytest.mark.parametrize(
    "plan",
    [
        {},
        {"shard_bytes": 6_000, "max_fan_out": 5},
        {"shard_bytes": 9_000, "hot_documents": 20},
    ],
)
def test_spans_match_brute_force_for_each_sharding_plan(spark, no_broadcast, plan):
    rng = random.Random(0)
    passages = [generate_text(rng, n, "bb") for n in (5, 9, 12, 40, 90)]
    texts = [
        generate_text(rng, 30)
        + rng.choice(passages)
        + generate_text(rng, 5)
        + passages[2]
        for _ in range(150)
    ]
    long_text = generate_text(rng, 30_000, "cc")
    window = "0123456789" * 4 + "abcdefghij"
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[900:-900],
        "z" * 70_000,
        "z" * 50,
        "z" * 49,
        texts[0],
        texts[0],
    ]
    texts += [
        window,
        window,
        window[:25],
        window[25:],
        f"-{window[:49]}-",
        2 * generate_text(rng, 30),
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    rows += [rows[3], rows[-1], (None, texts[0])]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept_bytes", "span", "shard"
    )
    result_rows = dedup_substrings(docs, **plan).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, 50))
    assert {row.span for row in result_rows} == {"own"}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_has_no_removed_spans(spark, rows):
    actual = dedup_substrings(documents(spark, rows)).collect()
    assert [(row.removed_spans, row.kept_bytes) for row in actual] == [([], b"")] * len(
        rows
    )
