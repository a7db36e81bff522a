"""Helpers for generating small synthetic text corpora."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi ren tus vel an or pi sha de wu".split(),
    "bb": "zé qui ñor bla ü gra oi xe fö tra ej ce".split(),
    "cc": "да не ко ли ст ра ми по ве жу ты ос".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "a b c\x85d\x1ce\x00",
    "😀 İß É",
]


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate about ``num_words`` words, split into sentences and lines."""
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 20))
        sentences.append(
            " ".join(words(rng, length, lang)).capitalize() + "." + rng.choice("  \n")
        )
        num_words -= length
    return "".join(sentences).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs escaping, all set to "own"."""
    return docs_df.withColumns({name: F.lit("own") for name in [*names, "odd.na`me"]})


def brute_force_components(nodes: Iterable, has_edge: Callable[..., bool]) -> dict:
    """Map each node to the smallest node in its connected component by testing all pairs."""
    labels, unvisited = {}, sorted(nodes)
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            labels[node] = component[0]
            neighbors = [other for other in unvisited if has_edge(node, other)]
            component += neighbors
            unvisited = [other for other in unvisited if other not in neighbors]
    return labels
