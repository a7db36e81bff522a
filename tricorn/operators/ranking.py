"""PageRank with edges weighted by their triangle counts."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tricorn.graph import Graph
from tricorn.operators.layout import Layout
from tricorn.operators.triangles import explode_triangle_edges, triangles
from tricorn.plans.blocks import (
    Inbox,
    block_count,
    make_message,
    scatter,
    collect_summaries,
)
from tricorn.plans.storage import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of steps between convergence checks.
MAX_STEPS_PER_RUN = 20
FULL_PRECISION_BITS = 53
# Significant bits sent in the last step of the first run. Each step roughly halves earlier
# errors, so each preceding step sends one bit fewer.
LAST_STEP_BITS = 38
# Relative error assumed when planning a run, until the residuals provide a bound.
ASSUMED_ERROR = 12.0


def triangle_weighted_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return ``id, strength, score`` for each node in at least one triangle. Scores sum to 1.

    A node distributes its score to its neighbours in proportion to each edge's triangle count.
    Iteration stops only when the residuals guarantee that every score is within the
    relative ``tolerance`` of the exact solution.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1.")
    schema = "id BIGINT, strength BIGINT, score DOUBLE"
    layout = Layout(
        explode_triangle_edges(triangles(graph)),
        block_count(graph.spark, graph.edges.rows),
    )
    if not layout.items:
        return graph.nodes.df.limit(0).selectExpr(
            "id", "degree AS strength", "0D AS score"
        )
    with layout:
        state = materialize(
            layout.step(layout.step(layout.own, _send_unit_scores), _sum_strengths)
        )
        total_strength = collect_summaries(state.df).sum()
        rank_params = {
            "damping": damping,
            "base": (1 - damping) / layout.items,
            "total": total_strength,
        }
        error, final_bits = ASSUMED_ERROR, LAST_STEP_BITS
        while True:
            schedule = _chebyshev_steps(damping, min(tolerance / error, 1))
            initial_bits = final_bits - len(schedule)
            messages = layout.step(
                state.df, partial(_start_run, **rank_params, bits=initial_bits)
            )
            for step, (momentum, stride) in enumerate(schedule, start=1):
                bits = (
                    FULL_PRECISION_BITS
                    if step == len(schedule)
                    else initial_bits + step
                )
                step_params = {"momentum": momentum, "stride": stride, "bits": bits}
                kernel = partial(
                    _chebyshev_update,
                    damping=damping,
                    base=rank_params["base"],
                    **step_params,
                )
                messages = layout.step(messages, kernel)
            prev_state, state = state, materialize(
                layout.step(messages, partial(_finish_run, **rank_params))
            )
            prev_state.release()
            max_residual, max_share_ratio = collect_summaries(state.df).max(axis=1)
            # A score's error is at most max_residual * (exact score + share of total strength).
            error_bound = max_residual * (1 + max_share_ratio)
            error = (
                error_bound / (1 - error_bound) if error_bound < 0.5 else ASSUMED_ERROR
            )
            if error <= tolerance:
                return layout.rows(state.df, _extract_rank_columns, schema)
            final_bits = FULL_PRECISION_BITS + MAX_STEPS_PER_RUN


def _chebyshev_steps(damping: float, reduction: float) -> list[tuple[float, float]]:
    """Return the shortest (momentum, step size) schedule that scales the error by ``reduction``.

    The schedule is capped at ``MAX_STEPS_PER_RUN`` steps. A random walk on triangle edges has
    eigenvalues in [-1/2, 1], and Chebyshev iteration over that range needs about a quarter as
    many passes as plain power iteration.
    """
    eigen_min = 1 - damping
    eigen_max = 1 + damping / 2
    center = (eigen_max + eigen_min) / 2
    radius = (eigen_max - eigen_min) / 2
    required_steps = math.ceil(math.acosh(1 / reduction) / math.acosh(center / radius))
    steps = [(0.0, 1 / center)]
    ratio = radius / center
    while len(steps) < min(required_steps, MAX_STEPS_PER_RUN):
        prev_ratio = ratio
        ratio = 1 / (2 * center / radius - ratio)
        steps.append((prev_ratio * ratio, 2 * ratio / radius))
    return steps


def _send_unit_scores(inbox: Inbox) -> Iterator[dict]:
    ones = np.ones(inbox.of("own")[0]["length"])
    yield make_message("ones", inbox.block, [ones])
    yield from _send(inbox, ones, FULL_PRECISION_BITS)


def _sum_strengths(inbox: Inbox) -> Iterator[dict]:
    strengths = _sum_incoming(inbox, inbox.of("ones")[0]["length"]).astype(np.int64)
    yield make_message("strengths", inbox.block, [strengths])
    yield make_message("summary", inbox.block, [[strengths.sum()]])


def _start_run(
    inbox: Inbox, damping: float, base: float, total: int, bits: int
) -> Iterator[dict]:
    [strengths], [scores] = inbox.columns("strengths"), inbox.columns("scores")
    if not inbox.of("scores"):
        scores = base + damping * strengths / total
    return _propagate_scores(inbox, scores, np.zeros_like(scores), bits)


def _chebyshev_update(
    inbox: Inbox, damping: float, base: float, momentum: float, stride: float, bits: int
) -> Iterator[dict]:
    scores, deltas = inbox.columns("moving")
    residuals = base + damping * _sum_incoming(inbox, len(scores)) - scores
    deltas = momentum * deltas + stride * residuals
    return _propagate_scores(inbox, scores + deltas, deltas, bits)


def _finish_run(
    inbox: Inbox, damping: float, base: float, total: int
) -> Iterator[dict]:
    """Measure residuals with one full-precision power iteration, which cannot increase the error."""
    [strengths], [prev_scores, _] = inbox.columns("strengths"), inbox.columns("moving")
    scores = base + damping * _sum_incoming(inbox, len(prev_scores))
    strength_shares = strengths / total
    scaled_residuals = abs(scores - prev_scores) / (
        base + (1 - damping) * strength_shares
    )
    share_ratios = strength_shares / np.maximum(scores, base)
    yield from inbox.of("strengths")
    yield make_message("scores", inbox.block, [scores])
    yield make_message(
        "summary",
        inbox.block,
        [[scaled_residuals.max(initial=0)], [share_ratios.max(initial=0)]],
    )


def _extract_rank_columns(inbox: Inbox) -> dict:
    kind_by_column = {"id": "own", "strength": "strengths", "score": "scores"}
    return {name: inbox.columns(kind)[0] for name, kind in kind_by_column.items()}


def _propagate_scores(
    inbox: Inbox, scores: np.ndarray, deltas: np.ndarray, bits: int
) -> Iterator[dict]:
    yield from inbox.of("strengths")
    yield make_message(
        "moving", inbox.block, _round_to_bits(np.array([scores, deltas]), bits)
    )
    yield from _send(inbox, scores / inbox.columns("strengths")[0], bits)


def _send(inbox: Inbox, values: np.ndarray, bits: int) -> Iterator[dict]:
    """Send weighted sums to ghost nodes' home blocks, and local nodes' values to their replicas."""
    local_nodes, ghost_nodes, weights = inbox.columns("cells")
    [home_blocks], (replica_blocks, replicated_nodes) = inbox.columns(
        "homes"
    ), inbox.columns("visits")
    partial_sums = np.bincount(
        ghost_nodes, weights * values[local_nodes], len(home_blocks)
    )
    yield from scatter(
        "sums", home_blocks, [_round_to_bits(partial_sums, bits)], inbox.block
    )
    yield from scatter(
        "values",
        replica_blocks,
        [_round_to_bits(values, bits)[replicated_nodes]],
        inbox.block,
    )


def _sum_incoming(inbox: Inbox, num_nodes: int) -> np.ndarray:
    """Return the weighted sum of the values each local node received from its neighbours."""
    (local_nodes, ghost_nodes, weights), (_, replicated_nodes) = inbox.columns(
        "cells"
    ), inbox.columns("visits")
    ghost_contributions = np.bincount(
        local_nodes, weights * inbox.columns("values")[0][ghost_nodes], num_nodes
    )
    return ghost_contributions + np.bincount(
        replicated_nodes, inbox.columns("sums")[0], num_nodes
    )


def _round_to_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Round to ``bits`` significant bits so that the trailing zeros compress away in messages."""
    mantissas, exponents = np.frexp(values)
    return np.ldexp(np.rint(mantissas * 2.0**bits), exponents - bits)
