"""Predefined corpus queries. Each takes ``(spark, folder)`` and reads the folder's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricorn.llm import bpe, mtree
from tricorn.llm.language import fit_language_model
from tricorn.llm.line_dedup import dedup_lines
from tricorn.llm.mixing import MixConfig, mix_sources
from tricorn.llm.quality_classifier import fit_quality_model
from tricorn.llm.quality_rules import apply_quality_rules
from tricorn.llm.simhash import find_near_duplicate_groups
from tricorn.llm.suffix_dedup import dedup_substrings
from tricorn.llm.toxicity import fit_toxicity_model

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

# The standard mix upweights the small curated sources and the less common languages.
STANDARD_MIX = MixConfig(
    domain_of={f"src{n}": "reference" if n < 17 else "forums" for n in range(14, 20)},
    domains={"web": 0.6, "reference": 0.25, "forums": 0.15},
    languages={"en": 5, "de": 2, "fr": 2, "es": 1.5},
    share=0.8,
    max_epochs=2,
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Map labels to a ``grade``: 0 for low quality, 1 for good but toxic, 2 for other good text."""
    grade_sql = (
        "CASE quality WHEN 0 THEN 0 WHEN 1 THEN IF(toxic = 1, 1, 2) END AS grade"
    )
    return load(spark, folder, "labels").selectExpr("doc_id", grade_sql)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return apply_quality_rules(load(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        load(spark, folder, "documents"), bpe.load_ranks()
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, find the top five other embeddings by inner product."""
    vectors = mtree.quantize(load(spark, folder, "embeddings"))
    return mtree.search(
        mtree.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard mix, with one row per document for each epoch that uses it."""
    mixed_df = mix_sources(load(spark, folder, "documents"), STANDARD_MIX)
    return mixed_df.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    held_out_sql = _in_fold(1, of=3)
    docs = load(spark, folder, "documents")
    model = fit_toxicity_model(
        docs, load(spark, folder, "labels").where(f"NOT {held_out_sql}")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{held_out_sql} AS held_out",
        "score",
        "int(score >= 0.7) AS predicted",
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and output digests."""
    return dedup_substrings(load(spark, folder, "documents"), width=50).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - octet_length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's languages, holding out a quarter of the documents from training."""
    held_out_sql = _in_fold(2, of=4)
    docs = load(spark, folder, "documents")
    predictions_df = fit_language_model(docs.where(f"NOT {held_out_sql}")).identify(
        docs
    )
    return predictions_df.selectExpr(
        "doc_id", f"{held_out_sql} AS held_out", "lang_pred", "score", "languages"
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        load(spark, folder, "documents"), shingle_words=3, radius=2
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be grade 1 or higher."""
    docs = load(spark, folder, "documents")
    scored_df = fit_quality_model(docs, quality_ratings(spark, folder)).rate(docs)
    return scored_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(load(spark, folder, "documents")).select(
        "doc_id", "text", "removed_lines"
    )


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"
