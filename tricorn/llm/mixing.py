"""Corpus mixing to target weights over a hierarchy of domains, languages and sources.

A token budget is allocated top-down by weight. A node's shortfall is redistributed to its siblings
first, and only then to the siblings of its ancestors. Each leaf samples its documents epoch by
epoch, in a seeded random order per epoch, until its budget is met.

Only token counts are shuffled. They determine a per-leaf cutoff that is used to filter the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.llm.texts import WORD_PATTERN
from tricorn.plans.rows import aggregate
from tricorn.plans.skew import HotKeyBuckets, hot_keys, lookup
from tricorn.plans.storage import MaterializedTable, materialize

LEAF_COLUMNS = ["domain", "lang", "source"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixConfig:
    """Weights and token budget for a corpus mixture.

    ``domains``, ``languages`` and ``sources`` set a node's weight relative to its siblings. Weights
    default to 1, and a weight of 0 excludes the node. ``domain_of`` maps sources to domains.
    The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. No document
    is used more than ``max_epochs`` times.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domains: Mapping[str, float] = field(default_factory=dict)
    languages: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = chain(
            self.domains.values(), self.languages.values(), self.sources.values()
        )
        if not all(0 <= n < math.inf for n in [*weights, self.tokens or 0, self.share]):
            raise ValueError("Weights and budgets must be finite and not negative.")
        if self.max_epochs < 1:
            raise ValueError("max_epochs must be at least 1.")


def mix_sources(
    docs: DataFrame, config: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and ``epoch`` (from 0), with ``domain`` and ``n_tokens``.

    ``tokens`` is a document's token count and defaults to its word count. Documents are never
    truncated, so a leaf can exceed its budget by less than one document. Documents without tokens,
    such as null or empty texts, are excluded. A null language or source is treated as "unknown".
    Rows with duplicate or null ids each count, and are included or excluded together. If the corpus
    cannot meet the budget, all of it is used ``max_epochs`` times.
    """
    assigned = _assign_leaves(docs, config, tokens)
    token_counts = materialize(assigned.drop("row")).where("n_tokens > 0")
    hot = cache(partial(hot_keys, token_counts, LEAF_COLUMNS))
    leaves = materialize(
        allocate_leaf_budgets(token_counts.df, config).selectExpr(
            *LEAF_COLUMNS,
            "documents",
            "budget div supply AS epochs",
            "budget % supply AS rest",
        )
    )
    # Sort key in [0, 2**63) that orders the documents in a leaf's final, partial epoch.
    sort_key = f"shiftrightunsigned(xxhash64({config.seed}L, epochs, doc_id), 1)"
    cutoffs = _compute_cutoffs(token_counts, leaves.where("rest > 0"), sort_key, hot)
    plan = materialize(
        leaves.df.select(*LEAF_COLUMNS, "epochs").join(cutoffs, LEAF_COLUMNS, "left")
    )

    copies_expr = f"int(epochs) + int(coalesce({sort_key} <= cutoff, false)) AS copies"
    with_copies = lookup(assigned, plan, LEAF_COLUMNS, hot=hot).selectExpr(
        "row", "domain", "n_tokens", copies_expr
    )
    epoch_expr = "explode(IF(n_tokens > 0 AND copies > 0, sequence(0, copies - 1), NULL)) AS epoch"
    added_cols = ["domain", "n_tokens", "epoch"]
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return with_copies.selectExpr("*", epoch_expr).select(*input_cols, *added_cols)


def allocate_leaf_budgets(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``domain, lang, source, documents, supply, budget`` per leaf with nonzero weights.

    ``token_counts`` has one row per document, with its leaf and ``n_tokens``. The budgets are
    integers that sum to the configured budget, capped at the total capacity of the leaves.
    """
    totals = aggregate(
        token_counts, LEAF_COLUMNS, documents="count(*)", supply="sum(n_tokens)"
    )
    leaf_stats = materialize(totals, tokens="coalesce(sum(supply), 0)")
    weights = {
        level: _map_values(
            level, {name: float(w) for name, w in level_weights.items()}, 1.0
        )
        for level, level_weights in zip(
            LEAF_COLUMNS, (config.domains, config.languages, config.sources)
        )
    }
    leaves = leaf_stats.df.where(F.least(*weights.values()) > 0)
    total_budget = config.tokens
    if total_budget is None:
        total_budget = round(config.share * leaf_stats.stats["tokens"])

    budgets = None
    for depth, level in enumerate(LEAF_COLUMNS):
        parent_cols = LEAF_COLUMNS[:depth]
        nodes = aggregate(
            leaves, [*parent_cols, level], capacity=f"{config.max_epochs} * sum(supply)"
        )
        nodes = (
            nodes.join(budgets, parent_cols)
            if parent_cols
            else nodes.withColumn("budget", F.lit(total_budget))
        )
        budgets = _allocate_budget(
            nodes.withColumn("weight", weights[level]), parent_cols, level
        )
    return leaves.join(budgets, LEAF_COLUMNS)


def _allocate_budget(nodes: DataFrame, parent_cols: list[str], level: str) -> DataFrame:
    """Replace the parent's ``budget`` on each node with its weighted max-min fair allocation.

    Siblings get the same rate per unit of weight, capped at their capacity. They saturate in order
    of capacity per weight, and the rate is the maximum available to any sibling once all preceding
    siblings are saturated.
    """
    sibling_window = f"PARTITION BY {', '.join(parent_cols) or 'true'}"
    ordered_window = f"{sibling_window} ORDER BY capacity / weight, {level}"
    remaining_budget = f"budget + capacity - sum(capacity) OVER ({ordered_window})"
    remaining_weight = f"sum(weight) OVER ({ordered_window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    exprs = (
        f"({remaining_budget}) / {remaining_weight} AS offer",
        f"least(capacity, weight * max(offer) OVER ({sibling_window})) AS due",
        # Round the running totals instead of individual allocations to preserve the sum.
        f"bigint(round(sum(due) OVER ({ordered_window}))) AS so_far",
        f"least(capacity, so_far - lag(so_far, 1, 0) OVER ({ordered_window})) AS own",
    )
    for expr in exprs:
        nodes = nodes.selectExpr("*", expr)
    return nodes.selectExpr(*parent_cols, level, "own AS budget")


def _compute_cutoffs(
    token_counts: MaterializedTable,
    leaves: MaterializedTable,
    sort_key: str,
    hot: Callable[[], HotKeyBuckets],
) -> DataFrame:
    """Return each leaf's ``cutoff``: the sort key at which its cumulative tokens reach ``rest``.

    A leaf's n documents are split into about sqrt(n) range buckets. The bucket totals identify
    the one containing the cutoff, and only that bucket is sorted.
    """
    bucket_expr = f"floor(place / {2**63}D * ceil(sqrt(documents))) AS stretch"
    bucketed = lookup(token_counts, leaves, LEAF_COLUMNS, hot=hot).selectExpr(
        "*", f"{sort_key} AS place", bucket_expr
    )
    cutoff_buckets = materialize(_find_cutoff_step(bucketed, "stretch"))
    boundary_docs = lookup(
        bucketed.drop("rest"), cutoff_buckets, [*LEAF_COLUMNS, "stretch"]
    )
    return _find_cutoff_step(boundary_docs, "place").selectExpr(
        *LEAF_COLUMNS, "place AS cutoff"
    )


def _find_cutoff_step(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative tokens reach ``rest``.

    The returned ``rest`` is the number of tokens still needed from the rows with that value.
    """
    totals = aggregate(df, [*LEAF_COLUMNS, "rest", order_col], tokens="sum(n_tokens)")
    remaining_budget = f"rest + tokens - sum(tokens) OVER (PARTITION BY {', '.join(LEAF_COLUMNS)} ORDER BY {order_col})"
    cutoff_rows = totals.selectExpr("*", f"{remaining_budget} AS due").where(
        "due BETWEEN 1 AND tokens"
    )
    return cutoff_rows.selectExpr(*LEAF_COLUMNS, order_col, "due AS rest")


def _assign_leaves(
    docs: DataFrame, config: MixConfig, tokens: Column | None
) -> DataFrame:
    """Return each document as a ``row`` struct with its id, leaf columns and ``n_tokens``."""
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    return docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        _map_values("source", config.domain_of, config.default_domain).alias("domain"),
        *(F.coalesce(name, F.lit(UNKNOWN)).alias(name) for name in ("lang", "source")),
        token_count.cast("long").alias("n_tokens"),
    )


def _map_values(
    column: str, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(map_col[F.col(column)], F.lit(default))
