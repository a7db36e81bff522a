"""Reject documents whose text statistics are outliers for their language and source.

Uses only built-in SQL functions and never shuffles the text.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.llm.mcd import chi_square_quantile, fit_mcd, squared_distance
from tricorn.llm.texts import WORD_PATTERN
from tricorn.plans.skew import hot_keys, lookup
from tricorn.plans.storage import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Maps each statistic, transformed to be roughly symmetric, to a minimum scale that allows for normal
# variation in prose even in a zero-variance cohort. Repetition is measured as the factor by which
# it inflates a text, which stays small for a repeated line or two but has no upper bound.
OUTLIER_FEATURES = {
    "ln(n_words)": 0.8,
    "ln(word_chars / n_words)": 0.15,
    "sqrt(n_symbols / n_words)": 0.08,
    "sqrt(n_capitals / word_chars)": 0.08,
    "ln(n_lines / (n_lines - n_dup_lines))": 0.2,
    "ln(n_words / (n_words - n_repeat_words))": 0.1,
}

# A document's cohort keys, from most to least specific. Null is treated as a regular value.
COHORT_KEYS_SQL = (
    "array(xxhash64(2, isnull(lang), lang, source), xxhash64(1, lang), 0L)"
)


def apply_quality_rules(
    docs: DataFrame,
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-4,
    min_cohort_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the base statistics and ``base_failed, kept, distance`` per input row.

    A text fails the base rules if it has under 50 words (including null or empty text), or if over
    half of its words are in repeated trigrams; its ``distance`` is then null. The remaining texts
    are used to fit a minimum covariance determinant (MCD) model per language and source, with the
    given ``support_fraction``. A text is kept unless its Mahalanobis distance exceeds the threshold
    that gives ``false_positive_rate`` on a normally distributed cohort.

    Cohorts with fewer than ``min_cohort_size`` such texts fall back to the fit for the language,
    then for the corpus; if that is also too small, only the base rules apply. A null language or
    source forms its own cohort. Duplicate rows are each counted and get identical results, rows
    with null ids are evaluated normally, and other columns are ignored.
    """
    features_sql = ", ".join(
        f"{expr} / {min_scale}" for expr, min_scale in OUTLIER_FEATURES.items()
    )
    stats_df = text_statistics(docs).selectExpr("*", f"{BASE_FAILED} AS base_failed")
    features_df = materialize(stats_df).df.selectExpr(
        "*",
        f"IF(base_failed, NULL, array({features_sql})) AS x",
        f"{COHORT_KEYS_SQL} AS cohorts",
    )
    points_df = features_df.where("NOT base_failed").selectExpr(
        "explode(cohorts) AS cohort", "x"
    )
    get_hot_keys = cache(
        partial(
            hot_keys, features_df.selectExpr("explode(cohorts) AS cohort"), "cohort"
        )
    )
    models = fit_mcd(
        points_df,
        len(OUTLIER_FEATURES),
        support_fraction,
        min_cohort_size,
        get_hot_keys,
    )

    features_df = features_df.withColumn("distance", F.lit(None).cast("double"))
    distance_col = F.expr(
        f"coalesce(distance, sqrt({squared_distance(len(OUTLIER_FEATURES))}))"
    )
    for level in range(3):
        keyed_df = features_df.selectExpr("*", f"cohorts[{level}] AS cohort")
        joined_df = lookup(keyed_df, models, "cohort", "left", get_hot_keys)
        features_df = joined_df.withColumn("distance", distance_col).drop(
            *models.df.columns
        )
    max_distance = (
        chi_square_quantile(1 - false_positive_rate, len(OUTLIER_FEATURES)) ** 0.5
    )
    kept_sql = (
        f"NOT base_failed AND coalesce(distance <= {max_distance}D, true) AS kept"
    )
    return features_df.selectExpr(
        "doc_id", *BASE_STATISTICS, "base_failed", kept_sql, "distance"
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, source`` and full-text counts, which are 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    trigrams that occur more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized_df = docs.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        _count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
        _count_matches(text, UPPERCASE_PATTERN).alias("n_capitals"),
    )
    newly_covered_sql = (
        "transform(repeats, (at, i) -> least(3, at - get(repeats, i - 1)))"
    )
    return _with_repeated_trigrams(tokenized_df).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"aggregate({newly_covered_sql}, 0L, (total, n) -> total + n) AS n_repeat_words",
        "bigint(size(lines)) AS n_lines",
        "n_capitals",
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of the repeated trigrams in ``words``.

    Each key packs a trigram's hash into the high bits and its position into the low bits. Sorting
    the keys finds candidates cheaply, and only those are compared as text. Each array is referenced
    more than once in the next step, which stops the optimiser from inlining it into a lambda.
    """
    key_sql = "shiftleft(bigint(hash(word, words[i + 1], words[i + 2])), 32) + i"
    start_words_sql = "slice(words, 1, greatest(size(words) - 2, 0))"
    same_hash_sql = " OR ".join(
        f"shiftright(key ^ get(keys, i {sign} 1), 32) = 0" for sign in "-+"
    )
    trigram_sql = "struct(concat_ws(' ', slice(words, int(key & 2147483647) + 1, 3)) AS text, key)"
    same_text_sql = " OR ".join(
        f"found.text = get(suspects, i {sign} 1).text" for sign in "-+"
    )
    repeated_keys_sql = f"filter(suspects, (found, i) -> {same_text_sql}).key"
    for name, array_sql in (
        ("keys", f"transform({start_words_sql}, (word, i) -> {key_sql})"),
        (
            "suspects",
            f"transform(filter(keys, (key, i) -> {same_hash_sql}), key -> {trigram_sql})",
        ),
        ("repeats", f"transform({repeated_keys_sql}, key -> key & 2147483647)"),
    ):
        df = df.selectExpr("*", f"sort_array({array_sql}) AS {name}")
    return df
