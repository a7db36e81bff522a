"""Grade documents using ordinal regression on hashed text features.

In the cumulative logit model, a single weight vector gives each text a score s. With ordered
thresholds t, the probability of the k-th grade or higher is sigmoid(s - t[k]). This yields an
expected grade for ranking and a tail probability for filtering.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.llm.ordinal import SparseRows, fit_cumulative_logit, sigmoid
from tricorn.llm.texts import (
    TokenizedTexts,
    hash_uint64,
    valid_text,
    with_arrow_columns,
)
from tricorn.llm.training import labelled_sample

log = logging.getLogger(__name__)

FEATURE_BITS = 18
# Smoothing term added to the word count so that very short texts carry little weight.
PRIOR_WORDS = 8


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with the sorted training ``grades`` and a threshold between adjacent ones."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def rate(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` and ``kept``, based only on the text.

        The tail probability is P(grade >= ``min_grade``), and a document is kept if it is at least
        ``min_probability``. Null texts and texts with no words get the lowest grade and probability
        0. A model trained on a single grade assigns it to every text with words. A model trained on
        no examples returns null grades and keeps every text with words.
        """

        def score_batch(texts: pa.Array) -> list:
            features = hashed_features(texts)
            has_words = features.sizes > 0
            if not len(self.grades):
                return [[None] * len(texts), has_words.astype(float)]
            exceedance_probs = sigmoid(
                features.times(self.weights)[:, None] - self.thresholds
            )
            exceedance_probs[~has_words] = 0
            tail_probs = np.column_stack(
                [has_words, exceedance_probs, np.zeros(len(texts))]
            )
            expected_grades = self.grades[0] + exceedance_probs @ np.diff(self.grades)
            return [
                expected_grades,
                tail_probs[:, np.searchsorted(self.grades, min_grade)],
            ]

        output_schema = "expected_grade DOUBLE, tail_probability DOUBLE"
        scored_df = with_arrow_columns(docs, score_batch, [valid_text()], output_schema)
        return scored_df.withColumn(
            "kept", F.col("tail_probability") >= min_probability
        )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 6_000, ridge: float = 0.02
) -> QualityModel:
    """Train on at most ``max_examples`` documents labelled with an integer ``ratings.grade``.

    Features are extracted on the executors and collected to the driver. Null grades are ignored,
    the highest grade is used when there are several, and duplicate texts count once. ``ridge`` is
    the L2 regularisation strength.
    """

    def extract_features(texts: pa.Array) -> list:
        matrix = hashed_features(texts)
        offsets = np.append(0, np.cumsum(matrix.sizes)).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (matrix.columns, matrix.values)
        ]

    sample_df = labelled_sample(docs, ratings, "grade", max_examples)
    features_df = with_arrow_columns(
        sample_df,
        extract_features,
        [F.col("text")],
        "at ARRAY<INT>, value ARRAY<FLOAT>",
    )
    examples = (
        features_df.drop("text")
        .toArrow()
        .sort_by([("key", "ascending"), ("label", "ascending")])
    )
    grades, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    weights = np.zeros(2**FEATURE_BITS)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        columns, feature_ids = pd.factorize(pc.list_flatten(examples["at"]).to_numpy())
        sizes = pc.list_value_length(examples["at"]).to_numpy()
        features = SparseRows(
            sizes, columns, pc.list_flatten(examples["value"]).to_numpy()
        )
        weights[feature_ids], thresholds, n_iterations = fit_cumulative_logit(
            features, labels, len(feature_ids), ridge
        )
        log.info(
            "Fitted grades %s to %d texts in %d steps",
            grades,
            len(labels),
            n_iterations,
        )
    return QualityModel(grades, weights, thresholds)


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return square-root-scaled frequencies of each text's hashed words, shapes and shape bigrams.

    A word shape encodes case and punctuation. A shape bigram combines the shapes of two adjacent
    words with a flag for whether they are the same word, which captures immediate repetition.
    """
    words = TokenizedTexts(texts)
    shapes = words.each(_hash_word_shapes(words.vocabulary))
    is_repeat = (words.code[1:] == words.code[:-1]).astype(np.uint64)
    same_doc = words.owner[1:] == words.owner[:-1]
    bigrams = hash_uint64(hash_uint64(shapes[:-1] + is_repeat) + shapes[1:])[same_doc]
    hashes = np.concatenate(
        [words.each(_hash_strings(pc.utf8_lower(words.vocabulary))), shapes, bigrams]
    )
    doc_indices = np.concatenate([words.owner, words.owner, words.owner[1:][same_doc]])

    mask = 2**FEATURE_BITS - 1
    flat_indices = (doc_indices << FEATURE_BITS) + (hashes.view(np.int64) & mask)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices = flat_indices >> FEATURE_BITS
    values = np.sqrt(counts / (words.counts[row_indices] + PRIOR_WORDS)).astype(
        np.float32
    )
    return SparseRows(
        np.bincount(row_indices, minlength=len(texts)), flat_indices & mask, values
    )


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's case and its punctuation pattern, with alphanumeric runs collapsed."""
    is_upper, is_lower = (
        np.asarray(check(vocabulary)) for check in (pc.utf8_is_upper, pc.utf8_is_lower)
    )
    shapes = (1 + is_upper + 2 * is_lower).astype(np.uint64)
    has_non_alpha = ~np.asarray(pc.utf8_is_alpha(vocabulary))
    patterns = pc.replace_substring_regex(
        vocabulary.filter(has_non_alpha), r"[\pL\pM\pN]+", "a"
    )
    shapes[has_non_alpha] += _hash_strings(patterns)
    return hash_uint64(shapes)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)
