"""Toxicity scoring with gradient-boosted trees on a few dense features and isotonic calibration.

The features are the hit densities of two lexicons (whole words and stems), the proximity of hits
to a second-person pronoun, and the rates of all-caps, emphatically punctuated and obfuscated words.
The lexicons are seeded with a few English insults and extended, in any language, from the labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.llm.texts import (
    TokenizedTexts,
    temp_column_name,
    valid_text,
    with_arrow_columns,
)
from tricorn.llm.training import labelled_sample
from tricorn.plans.rows import aggregate, union_by_name
from tricorn.plans.storage import MaterializedTable, materialize, scratch_scope

# Common insults included in every lexicon, even if absent from the labelled data.
SEED_WORDS = """
    asshole bastard bitch cretin dimwit douchebag dumbass halfwit idiot idiots imbecile jackass
    moron morons scumbag stupid
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()
# Character substitutions used to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
OBFUSCATION_PATTERN = r"\pL[0-9@$*#!]+\pL|^(\pL[-._]){3}"
EMPHASIS_PATTERN = r"[!?]"
EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…"

STEM_LENGTHS = (4, 5, 6)
STEM_MARKER = " "
NUM_FOLDS = 4
CALIBRATION_FOLD = 0
# Thresholds for adding a term to a lexicon. Support is the fraction of toxic texts containing it.
# Precision is the fraction of texts containing it that are toxic, smoothed by one extra clean text.
MIN_SUPPORT = 0.005
MIN_PRECISION = 0.7
MAX_LEXICON_TERMS = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Without both label classes it has no trees and returns the base rate."""

    lexicon: Sequence[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the calibrated probability that a text is toxic, using only the text.

        Null and empty texts are scored with all features set to 0.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        features_col = temp_column_name()
        raw_col = temp_column_name()
        calibrated_col = temp_column_name()
        features_df = _with_features(docs, self.lexicon, features_col)
        raw_scores = _with_raw_score(features_df, self.trees, features_col, raw_col)
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
        )
        scored = calibration.transform(raw_scores).withColumn(
            "score", F.col(calibrated_col)
        )
        return scored.drop(features_col, raw_col, calibrated_col)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, trees: int = 15
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents whose ``labels.toxic`` is 0 or 1.

    Null labels are ignored and texts are deduplicated. The examples are split into folds, and
    each fold's features use an out-of-fold lexicon, so the trees train on densities similar to
    those of unseen texts. One fold is held out from the trees for calibration.
    """
    with scratch_scope():
        examples = labelled_sample(
            docs, labels.where("toxic IN (0, 1)"), "toxic", max_examples
        )
        with_folds = examples.selectExpr("*", f"pmod(key, {NUM_FOLDS}) AS fold")
        sample = materialize(with_folds, toxic="count_if(label = 1)")
        base_rate = sample.stats["toxic"] / max(sample.rows, 1)
        if base_rate in (0, 1):
            return ToxicityModel(SEED_WORDS, base_rate)

        *out_of_fold_lexicons, lexicon = _fit_lexicons(sample)
        folds = [
            _with_features(sample.df.where(f"fold = {fold}"), terms, "features")
            for fold, terms in enumerate(out_of_fold_lexicons)
        ]
        is_training = f"fold != {CALIBRATION_FOLD}"
        features = materialize(
            union_by_name(*folds).drop("text"), training=f"count_if({is_training})"
        )
        if not features.stats["training"]:
            return ToxicityModel(lexicon, base_rate)
        # The features are small enough for one partition, and sorting makes the fit deterministic.
        sorted_df = features.df.coalesce(1).sortWithinPartitions("key", "label")
        estimator = GBTClassifier(
            maxIter=trees, maxDepth=3, stepSize=0.3, maxBins=128, seed=0
        )
        model = estimator.fit(sorted_df.where(is_training))
        holdout = _with_raw_score(
            sorted_df.where(f"NOT {is_training}"), model, "features", "raw"
        )
        # Add (0, 0) and (1, 1) so the calibration curve is defined however small the fold is.
        endpoints = docs.sparkSession.range(2, numPartitions=1).selectExpr("id", "id")
        calibration_points = holdout.selectExpr("raw", "double(label)").union(endpoints)
        calibration = IsotonicRegression(featuresCol="raw").fit(calibration_points)
        return ToxicityModel(lexicon, base_rate, model, calibration)


def dense_features(lexicon: pa.Array, texts: pa.Array) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per text."""
    tokens = TokenizedTexts(texts)
    normalized, *stems = _normalize_and_stem(tokens.vocabulary)
    is_word_hit = pc.is_in(normalized, lexicon)
    is_stem_hit = reduce(pc.or_, [pc.is_in(stem, lexicon) for stem in stems])
    word_hits = tokens.count(is_word_hit)
    stem_hits = tokens.count(is_stem_hit)
    is_hit = pc.or_(is_word_hit, is_stem_hit)
    is_pronoun = pc.is_in(normalized, pa.array(SECOND_PERSON))
    has_pattern = partial(pc.match_substring_regex, tokens.vocabulary)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.vocabulary), pc.greater(pc.utf8_length(normalized), 1)
    )
    num_tokens = np.maximum(tokens.counts, 1)
    return {
        "word_hits": word_hits,
        "word_density": word_hits / num_tokens,
        "stem_hits": stem_hits,
        "stem_density": stem_hits / num_tokens,
        # Unlike a count or density, this separates incidental hits from real ones at any length.
        "hit_evidence": tokens.count(is_hit) / np.sqrt(num_tokens),
        "second_person_rate": tokens.count(is_pronoun) / num_tokens,
        "second_person_proximity": _pronoun_proximity(tokens, is_hit, is_pronoun),
        "capitals_rate": tokens.count(is_all_caps) / num_tokens,
        "punctuation_rate": tokens.count(has_pattern(EMPHASIS_PATTERN)) / num_tokens,
        "obfuscation_rate": tokens.count(has_pattern(OBFUSCATION_PATTERN)) / num_tokens,
    }


def _fit_lexicons(sample: MaterializedTable) -> list[list[str]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""
    with_terms = with_arrow_columns(
        sample.df, _extract_terms, [F.col("text")], "terms ARRAY<STRING>"
    )
    doc_terms = with_terms.selectExpr("label", "fold", "explode(terms) AS term")
    min_count = MIN_SUPPORT * sample.stats["toxic"]

    def build_term_filter(holdout_fold: int) -> str:
        toxic_count = f"count_if(fold != {holdout_fold} AND label = 1)"
        return f"{toxic_count} >= greatest({min_count}, {MIN_PRECISION} * (count_if(fold != {holdout_fold}) + 1))"

    qualifies_sql = f"array({', '.join(map(build_term_filter, range(NUM_FOLDS + 1)))})"
    terms = aggregate(doc_terms, ["term"], toxic="sum(label)", qualifies=qualifies_sql)
    ranked_terms = terms.where("array_contains(qualifies, true)").orderBy(
        F.desc("toxic"), "term"
    )
    top_terms = ranked_terms.limit(MAX_LEXICON_TERMS).collect()
    return [
        SEED_WORDS + [row.term for row in top_terms if row.qualifies[i]]
        for i in range(NUM_FOLDS + 1)
    ]


def _extract_terms(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct words and stems of each text."""
    tokens = TokenizedTexts(texts)
    encoded = pa.concat_arrays(
        _normalize_and_stem(tokens.vocabulary)
    ).dictionary_encode()
    num_terms = max(len(encoded.dictionary), 1)
    codes = encoded.indices.to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    doc_term_keys = tokens.owner * num_terms + codes[:, tokens.code]
    doc_idx, term_idx = np.divmod(
        np.unique(doc_term_keys, return_counts=True)[0], num_terms
    )
    offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, encoded.dictionary.take(term_idx))]


def _normalize_and_stem(vocabulary: pa.Array) -> list[pa.Array]:
    """Lowercase, trim punctuation and decode leetspeak; return the words and their marked stems."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), EDGE_PUNCTUATION)
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    stems = [pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS]
    return [
        normalized,
        *(pc.binary_join_element_wise(stem, STEM_MARKER, "") for stem in stems),
    ]


def _pronoun_proximity(
    tokens: TokenizedTexts, is_hit: pa.Array, is_pronoun: pa.Array
) -> np.ndarray:
    """Return 1 / the minimum token distance from a hit to a pronoun, or 0 if either is absent."""
    hit_mask = tokens.each(is_hit)
    pronoun_mask = tokens.each(is_pronoun)
    positions = np.flatnonzero(hit_mask | pronoun_mask)
    left, right = positions[:-1], positions[1:]
    is_pair = (tokens.owner[left] == tokens.owner[right]) & (
        pronoun_mask[left] != pronoun_mask[right]
    )
    proximity = np.zeros(len(tokens.counts))
    np.maximum.at(proximity, tokens.owner[left[is_pair]], 1 / (right - left)[is_pair])
    return proximity


def _with_features(
    docs: DataFrame, lexicon: Sequence[str], output_col: str
) -> DataFrame:
    terms = pa.array(lexicon)

    def compute_features(texts: pa.Array) -> list:
        return [np.column_stack(list(dense_features(terms, texts).values())).tolist()]

    features_df = with_arrow_columns(
        docs, compute_features, [valid_text()], f"{output_col} ARRAY<DOUBLE>"
    )
    return features_df.withColumn(output_col, array_to_vector(output_col))


def _with_raw_score(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    model = trees.copy().setFeaturesCol(features_col).setProbabilityCol(output_col)
    scored = model.setRawPredictionCol("").setPredictionCol("").transform(df)
    return scored.withColumn(output_col, vector_to_array(output_col)[1])
