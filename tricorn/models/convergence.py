"""Convergence reporting for iterative model fits."""

from __future__ import annotations

import logging

log = logging.getLogger(__name__)

# Spark estimators require an iteration limit. Fits should reach their tolerance well before this.
MAX_ITERATIONS = 10_000


def convergence_columns(iterations: int) -> list[str]:
    """Return SQL expressions for the ``iterations`` and ``converged`` columns of a fit report."""
    if not (converged := iterations < MAX_ITERATIONS):
        log.warning("The fit did not converge in %d iterations.", iterations)
    return [f"{iterations} AS iterations", f"{converged} AS converged"]
