"""Language identification with a mixture model.

Each language has a distribution over hashed byte n-grams, which gives every word a likelihood.
A text is modelled as words drawn from several languages. Expectation-maximisation (EM) estimates
their mixture weights, and a language is selected only if it improves the log-likelihood by
more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tricorn.llm import texts as text_tools
from tricorn.llm.texts import (
    CHUNK_BYTES,
    ROW_BYTES,
    TokenizedTexts,
    byte_sizes,
    chunk_slices,
)
from tricorn.plans.rows import aggregate

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
NUM_BUCKETS = 2**17
MAX_LANGUAGES = 256
# Fraction of each language's probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.01
# Floor on a word's relative likelihood. Its inverse caps the likelihood ratio between languages.
MIN_LIKELIHOOD = 1e-4
# EM has converged for a text when no mixture weight changes by more than this.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages`` and a log-probability matrix of shape (buckets, languages)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame, penalty: float = 8.0) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``languages``, based only on the text.

        ``languages`` maps each selected language to its proportion of the words. ``lang_pred``
        is the top language, with ties broken alphabetically. ``score`` is its proportion,
        discounted by the probability that the text is in an unselected language. Each additional
        language must improve the log-likelihood by ``penalty`` plus half the log of the word count.

        A text that is null or has no letters gets "und", score 0 and no languages. The same
        applies to every text if the model has no languages.
        """
        schema = "lang_pred STRING, score DOUBLE, languages MAP<STRING, DOUBLE>"
        # Memory use per chunk scales with the number of words times the number of languages.
        chunk_bytes = 8 * CHUNK_BYTES // max(len(self.languages), 8)
        kernel = partial(_identify_languages, self, penalty)
        text = text_tools.valid_text()
        return text_tools.with_arrow_columns(docs, kernel, [text], schema, chunk_bytes)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the n-grams of all rows with a ``lang`` and a ``text``, including duplicates.

    Each task emits one partial count per language and bucket, and only the model is collected to
    the driver. Raises an error if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        "lang", text_tools.valid_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang STRING, bucket BIGINT, n BIGINT"
    )
    counts = aggregate(partial_counts, ["lang", "bucket"], n="sum(n)")
    counts_by_lang = aggregate(
        counts, ["lang"], cells="collect_list(struct(int(bucket), n))"
    )
    collected = counts_by_lang.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
    if collected.num_rows > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    probabilities = np.full(
        (NUM_BUCKETS, collected.num_rows), SMOOTHING / NUM_BUCKETS, dtype=np.float32
    )
    for lang_index, bucket_counts in enumerate(collected["cells"]):
        buckets, n = (column.to_numpy() for column in bucket_counts.values.flatten())
        probabilities[buckets, lang_index] += (1 - SMOOTHING) * n / n.sum()
    return LanguageModel(collected["lang"].to_pylist(), np.log(probabilities))


def estimate_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of texts and return their mixture weights and log-likelihoods.

    ``likelihoods`` has shape (languages, words), and ``counts`` holds the number of consecutive
    words in each text. A language with initial weight 0 is excluded from that text's mixture.
    Convergence is checked per text, so results do not depend on the rest of the batch.
    """
    weights = initial_weights / initial_weights.sum(axis=0)
    log_likelihood = np.zeros(len(counts))
    active = np.arange(len(counts))
    while len(active):
        offsets = np.cumsum(counts) - counts
        joint = likelihoods * np.repeat(
            weights[:, active].astype(np.float32), counts, axis=1
        )
        marginal = joint.sum(axis=0)
        new_weights = np.add.reduceat(joint / marginal, offsets, axis=1) / counts
        log_likelihood[active] = np.add.reduceat(
            np.log(marginal), offsets, dtype=np.float64
        )
        unconverged = abs(new_weights - weights[:, active]).max(axis=0) > TOLERANCE
        weights[:, active] = new_weights / new_weights.sum(axis=0)
        if not unconverged.all():
            likelihoods = likelihoods.compress(np.repeat(unconverged, counts), axis=1)
            active = active[unconverged]
            counts = counts[unconverged]
    return weights, log_likelihood


def _select_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Refit each text's top k languages for k = 1, 2, ..., and keep the best penalised fit."""
    uniform_weights = np.ones((len(likelihoods), len(counts)))
    full_weights, upper_bound = estimate_mixtures(likelihoods, counts, uniform_weights)
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    language_penalty = penalty + np.log(counts) / 2
    best_weights = np.zeros_like(full_weights)
    best_scores = np.full(len(counts), -np.inf)
    for k in range(1, len(likelihoods) + 1):
        # No subset fits better than the full mixture, so most texts stop after one iteration.
        can_improve = upper_bound - k * language_penalty > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, counts), axis=1
        )
        weights, scores = estimate_mixtures(
            active_likelihoods,
            counts[can_improve],
            (full_weights * (rank < k))[:, can_improve],
        )
        scores -= k * language_penalty[can_improve]
        improved = scores > best_scores[can_improve]
        indices = np.flatnonzero(can_improve)[improved]
        best_weights[:, indices], best_scores[indices] = (
            weights[:, improved],
            scores[improved],
        )
    return best_weights


def _identify_languages(model: LanguageModel, penalty: float, texts: pa.Array) -> list:
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)
    top_index = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    weights = np.zeros((len(model.languages), len(texts)))
    words = TokenizedTexts(texts)
    ngrams = _Ngrams(words.vocabulary)
    counts = words.count(ngrams.has_letter)
    if model.languages and (has_words := counts > 0).any():
        word_ids = words.code[words.each(ngrams.has_letter)]
        counts = counts[has_words]
        likelihoods = ngrams.likelihoods(model.log_probabilities).take(word_ids, axis=1)
        weights[:, has_words] = best_weights = _select_mixtures(
            likelihoods, counts, penalty
        )
        top_index[has_words] = best_weights.argmax(axis=0)
        log_likelihoods = np.add.reduceat(
            np.log(likelihoods), np.cumsum(counts) - counts, axis=1
        )
        log_ratios = np.where(
            best_weights > 0,
            -np.inf,
            log_likelihoods
            - log_likelihoods[top_index[has_words], np.arange(len(counts))],
        )
        score[has_words] = best_weights.max(axis=0) * np.exp(
            -np.logaddexp.reduce(log_ratios, initial=0)
        )
    mixtures = [[(labels[i], row[i]) for i in row.nonzero()[0]] for row in weights.T]
    return [labels[top_index], score, mixtures]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(NUM_BUCKETS))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(byte_sizes(texts) + ROW_BYTES, 2 * CHUNK_BYTES):
                words = TokenizedTexts(texts[chunk])
                frequencies = np.bincount(words.code, minlength=len(words.vocabulary))
                totals[language] += _Ngrams(words.vocabulary).counts(frequencies)
            if len(totals) > MAX_LANGUAGES:
                raise ValueError(
                    f"The lang column has more than {MAX_LANGUAGES} values."
                )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(buckets)),
            buckets,
            counts[buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "n"])


class _Ngrams:
    """Byte n-grams of the lowercased letters of each distinct word, space-padded at both ends."""

    def __init__(self, vocabulary: pa.Array):
        padded = pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), "", " ")
        is_alpha = pc.utf8_is_alpha(vocabulary)
        non_alpha = padded.filter(pc.invert(is_alpha))
        cleaned = pc.replace_substring_regex(non_alpha, r"[^\pL\pM]+", " ")
        normalized = pc.replace_with_mask(padded, pc.invert(is_alpha), cleaned)
        self.has_letter = np.array(is_alpha)
        self.has_letter[~self.has_letter] = np.asarray(
            pc.match_substring_regex(non_alpha, r"\pL")
        )
        self._sizes = byte_sizes(normalized)
        data = b"".join([*normalized.cast(pa.binary()).to_pylist(), bytes(7)])
        self._ahead = text_tools.sliding_uint64_view(
            np.frombuffer(data, dtype=np.uint8)
        ).copy()
        # Number of bytes remaining in the word at each offset, including the current byte.
        self._room = -text_tools.concat_ranges(-self._sizes, self._sizes)

    def counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the n-gram count per bucket, weighted by word frequency."""
        weights = np.repeat(frequencies * self.has_letter, self._sizes)
        return sum(
            np.bincount(self._buckets(n), weights, NUM_BUCKETS + 1)
            for n in NGRAM_ORDERS
        )[:NUM_BUCKETS]

    def likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return likelihoods of shape (languages, words), relative to each word's top language."""
        # N-grams that cross a word boundary are clipped to the last bucket, then masked out.
        per_byte = sum(
            log_probabilities.take(self._buckets(n), axis=0, mode="clip")
            * (self._room >= n)[:, None]
            for n in NGRAM_ORDERS
        )
        # N-gram orders overlap, so average their log-likelihoods instead of summing them.
        log_likelihoods = np.add.reduceat(
            per_byte, np.cumsum(self._sizes) - self._sizes
        ).T / len(NGRAM_ORDERS)
        log_likelihoods = np.ascontiguousarray(log_likelihoods)
        return np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(axis=0)), MIN_LIKELIHOOD
        )

    def _buckets(self, n: int) -> np.ndarray:
        """Return each offset's n-gram bucket, or ``NUM_BUCKETS`` if it crosses a word boundary."""
        hashes = text_tools.hash_uint64((self._ahead << (64 - 8 * n)) + n) & (
            NUM_BUCKETS - 1
        )
        return np.where(self._room >= n, hashes.view(np.int64), NUM_BUCKETS)
