"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.llm.texts import valid_text
from tricorn.plans.rows import aggregate


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``key, label, text`` for at most ``limit`` labelled documents, sampled by ID hash.

    Null labels and labels with no matching document are ignored. Documents with several labels
    take the maximum. Rows are deduplicated on ``key`` (the text hash) and ``label`` so that
    repeated texts don't dominate the fit.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = aggregate(valid_labels, ["doc_id"], label="max(label)")
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # Safe to broadcast: two numeric columns and at most ``limit`` rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = texts.select(
        F.xxhash64("text").alias("key"), "label", valid_text().alias("text")
    )
    return examples.dropDuplicates(["key", "label"])
