"""Tests for the built-in corpus queries and the pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.helpers import rows
from tests.llm import test_bpe, test_quality_rules, test_simhash, test_suffix_dedup
from tricorn.llm import queries


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


def read(folder: str, table_name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(folder) -> list[tuple]:
    return [(i, row["text"]) for i, row in sorted(read(folder, "documents").items())]


def result(query, spark, folder: str, expected_schema: str) -> list:
    result_df = query(spark, folder)
    assert ", ".join(" ".join(column) for column in result_df.dtypes) == expected_schema
    return sorted(result_df.collect(), key=lambda row: row[:2])


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_quality_rules_query(spark, folder, texts):
    schema = (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, distance double"
    )
    actual = result(queries.quality_rules, spark, folder, schema)
    labels = read(folder, "labels")
    assert [row[:7] for row in actual] == [
        (i, *test_quality_rules.reference_statistics(t)) for i, t in texts
    ]
    evaluated_rows = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    assert all(row.kept == labels[row.doc_id]["quality"] for row in evaluated_rows)


def test_bpe_round_trip(spark, folder, texts):
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    token_ids = {i: array("I", test_bpe.REFERENCE_ENCODER(text)) for i, text in texts}
    expected = [
        (i, len(token_ids[i]), sha256_hex(token_ids[i]), sha256_hex(text.encode()))
        for i, text in texts
    ]
    assert result(queries.bpe_round_trip, spark, folder, schema) == expected


def test_top_inner_products(spark, folder):
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'"
        )
        expected = rows(pa.table(connection.sql(queries.TOP_INNER_PRODUCTS_SQL)))
    assert result(queries.top_inner_products, spark, folder, schema) == expected


def test_source_mix(spark, data_root):
    schema = "doc_id bigint, epoch int, domain string, lang string, source string, n_tokens bigint"
    token_counts = Counter()
    for row in result(queries.source_mix, spark, f"{data_root}/sf0.1", schema):
        token_counts[row.domain] += row.n_tokens
    shares = {domain: n / token_counts.total() for domain, n in token_counts.items()}
    assert shares == pytest.approx(queries.STANDARD_MIX.domains, abs=0.01)


def test_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    actual = result(queries.toxicity, spark, folder, schema)
    labels = read(folder, "labels")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    held_out_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    confusion = Counter(
        (labels[row.doc_id]["toxic"], row.predicted) for row in held_out_rows
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 30 * confusion[0, 1]
    )


def test_suffix_dedup_query(spark, folder, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    sizes = {i: len(text.encode()) for i, text in texts}
    assert result(queries.suffix_dedup, spark, folder, schema) == [
        (i, sizes[i], sizes[i] - len(kept_bytes), len(spans), sha256_hex(kept_bytes))
        for i, spans, kept_bytes in test_suffix_dedup.brute_force_dedup(texts, 50)
    ]


def test_language_id(spark, folder):
    schema = (
        "doc_id bigint, held_out boolean, lang_pred string, score double, "
        "languages map<string,double>"
    )
    actual = result(queries.language_id, spark, folder, schema)
    docs = read(folder, "documents")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in actual if row.held_out
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_simhash_dedup(spark, folder, texts):
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    expected = [
        (i, f"{simhash:016x}", group_id)
        for i, simhash, group_id in test_simhash.brute_force_groups(texts, 2)
    ]
    assert result(queries.simhash_dedup, spark, folder, schema) == expected


def test_quality_classifier(spark, folder):
    schema = (
        "doc_id bigint, expected_grade double, tail_probability double, kept boolean"
    )
    actual = result(queries.quality_classifier, spark, folder, schema)
    labels = read(folder, "labels")
    assert all(
        row.kept == labels[row.doc_id]["quality"]
        for row in actual
        if row.doc_id in labels
    )


def test_line_dedup(spark, folder, texts):
    actual = result(
        queries.line_dedup,
        spark,
        folder,
        "doc_id bigint, text string, removed_lines array<int>",
    )
    line_counts = Counter(
        line for row in actual for line in row.text.split("\n") if line
    )
    assert len(actual) == len(texts) and set(line_counts.values()) == {1}
    assert len(line_counts) > 0.95 * len(
        {line for _, text in texts for line in text.split("\n")}
    )
