"""Minimum covariance determinant (MCD) estimates for many cohorts at once, in SQL alone.

The estimate is the mean and covariance of the share of a cohort's points that lie closest
together. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the points
nearest to the current fit by Mahalanobis distance, refit, and repeat while the determinant falls.

A step sums moments by narrow bands of distance before the shuffle, so a cohort of any size
leaves a few hundred rows per task, and nothing is collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.plans.rows import aggregate
from tricorn.plans.skew import HotKeyBuckets, lookup
from tricorn.plans.storage import MaterializedTable, materialize

BANDS_PER_DOUBLING = 32
# The steps end when no cohort's log-determinant falls by more than this.
TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support: float,
    min_points: int,
    hot: Callable[[], HotKeyBuckets],
) -> MaterializedTable:
    """``cohort, center, precision`` for each cohort of ``points`` that has ``min_points`` rows.

    ``points`` has a ``cohort`` and an array ``x``; the share ``support`` of each cohort is fitted.
    The identity is added to each covariance, so that a coordinate on which most points agree
    cannot make it singular: give ``x`` in units of the least spread worth assuming. ``precision``
    is the upper triangle of the inverse covariance, row by row.
    """
    fits = materialize(
        _initial_quartile_fits(points, dimensions).where(f"n >= {min_points}")
    )
    while fits.rows:
        nearest = _nearest_moments(
            lookup(points, fits, "cohort", hot=hot), dimensions, support
        )
        refitted = materialize(_refit(nearest, dimensions, support), gain="max(gain)")
        fits.release()
        fits = refitted
        if fits.stats["gain"] <= TOLERANCE:
            break
    return fits.select("cohort", "center", "precision")


def squared_distance(dimensions: int) -> str:
    """SQL for the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    return " + ".join(
        f"{1 if i == j else 2} * precision[{k}] * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for k, (i, j) in enumerate(_upper_triangle_indices(dimensions))
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The squared distance within which this share of a normal distribution lies."""
    low, high = 0.0, 200.0 + degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, degrees) < share
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, degrees: int) -> float:
    """The distribution function, by the series of the incomplete gamma function."""
    powers = (degrees / 2 + k for k in range(400))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def _initial_quartile_fits(points: DataFrame, dimensions: int) -> DataFrame:
    """A start that outliers cannot drag away: medians, and spreads from the quartiles."""
    axes = range(dimensions)
    quartiles = {
        f"q{i}": f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 1000)"
        for i in axes
    }
    # The quartiles of a normal distribution lie 1.349 standard deviations apart.
    precision = [
        f"1 / (1 + pow((q{i}[2] - q{i}[0]) / 1.349, 2))" if i == j else "0D"
        for i, j in _upper_triangle_indices(dimensions)
    ]
    return aggregate(points, ["cohort"], n="count(*)", **quartiles).selectExpr(
        "cohort",
        "n",
        f"array({', '.join(f'q{i}[1]' for i in axes)}) AS center",
        f"array({', '.join(precision)}) AS precision",
        "double('inf') AS lowest",
    )


def _nearest_moments(fitted: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Means of the coordinates and of their products over each cohort's nearest points."""
    terms = {f"m{i}": f"x[{i}]" for i in range(dimensions)}
    terms |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _upper_triangle_indices(dimensions)
    }
    band = f"floor({BANDS_PER_DOUBLING} * log2(1 + {squared_distance(dimensions)})) AS band"
    bands = aggregate(
        fitted.selectExpr("*", band),
        ["cohort", "n", "lowest", "band"],
        points="count(*)",
        **{name: f"sum({term})" for name, term in terms.items()},
    )
    nearer = "sum(points) OVER (PARTITION BY cohort ORDER BY band) - points"
    # The band in which the share is reached counts in part.
    taken = f"greatest(0D, least(1D, (n * {support}D - ({nearer})) / points)) AS taken"
    means = {name: f"sum(taken * {name}) / sum(taken * points)" for name in terms}
    return aggregate(bands.selectExpr("*", taken), ["cohort", "n", "lowest"], **means)


def _refit(moments: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Invert each covariance by the sweep operator, whose pivots multiply to the determinant."""
    cells = _upper_triangle_indices(dimensions)
    # Trimming shrinks the covariance of a normal distribution by a known factor.
    widen = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    matrix = moments.selectExpr(
        "cohort",
        "n",
        "lowest",
        f"array({', '.join(f'm{i}' for i in range(dimensions))}) AS center",
        "0D AS log_det",
        *(
            f"{widen}D * (m{i}_{j} - m{i} * m{j}) + {int(i == j)} AS a{i}_{j}"
            for i, j in cells
        ),
    )
    for k in range(dimensions):
        swept = {
            _matrix_entry_name(i, j): F.expr(_sweep_entry(i, j, k)) for i, j in cells
        }
        matrix = matrix.withColumns(
            {**swept, "log_det": F.expr(f"log_det + ln({_matrix_entry_name(k, k)})")}
        )
    return matrix.selectExpr(
        "cohort",
        "n",
        "center",
        f"array({', '.join(f'-{_matrix_entry_name(i, j)}' for i, j in cells)}) AS precision",
        "least(lowest, log_det) AS lowest",
        "lowest - log_det AS gain",
    )


def _sweep_entry(i: int, j: int, k: int) -> str:
    pivot = _matrix_entry_name(k, k)
    if i == j == k:
        return f"-1 / {pivot}"
    if k in (i, j):
        return f"{_matrix_entry_name(i, j)} / {pivot}"
    return f"{_matrix_entry_name(i, j)} - {_matrix_entry_name(i, k)} * {_matrix_entry_name(j, k)} / {pivot}"


def _matrix_entry_name(i: int, j: int) -> str:
    return f"a{min(i, j)}_{max(i, j)}"


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))
