"""Minimum covariance determinant estimates for many populations at once, in built-in functions.

The estimate is the mean and covariance of that share of a population's points whose covariance has
the least determinant, so the other points can't bend it. It is found by the concentration steps of
Rousseeuw and Van Driessen (1999) from two fixed starts. A step is one aggregation: it sums the
points' moments by distance, and keeps the nearest bins. No population is sorted or gathered.

Every variance is raised by 1, as a coordinate may be the same in most points. Scale coordinates so
that a difference of 1 doesn't matter.
"""

from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    posexplode,
    struct,
)

from eventlake.operators.skew import LookupTable

# Squared distances in one bin differ by about 3%, so a population has a few hundred bins.
_BINS_PER_E_FOLD = 32
# Steps end once no log determinant falls by more than this.
_TOLERANCE = 0.01
# The final estimate takes in all points within this quantile of the raw one.
_REWEIGHTING_QUANTILE = 0.975


def fit_mcd(
    points: DataFrame, dimensions: int, support: float, max_steps: int = 20
) -> DataFrame:
    """The ``mean`` and flat ``precision`` matrix of the arrays ``x`` of each ``population``.

    ``points`` are read once for every step. Up to ``1 - support`` of them may be outliers.
    """
    names = list(_moment_expressions(dimensions))
    fit = ["population", "start"]
    sums = [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(dimensions).items()
    ]
    distance = squared_mahalanobis_distance(dimensions)
    distance_bin = floor(log(distance + 1e-3) * _BINS_PER_E_FOLD).alias("bin")

    bins = Window.partitionBy(fit)
    missing = (
        support * F.sum("n").over(bins)
        - F.sum("n").over(bins.orderBy("bin"))
        + F.col("n")
    )
    taken = least(missing / F.col("n"), lit(1.0))
    taken_sums = [expr(f"sum(taken * {name}) AS {name}") for name in names]
    concentrated = _estimate_from_moments(
        dimensions, _consistency_factor(support, dimensions)
    )

    # One start is the ordinary covariance, the other a sphere around the ordinary mean.
    starts = array(
        _estimate_from_moments(dimensions, 1.0), _estimate_from_moments(dimensions, 0.0)
    )
    estimates = LookupTable(
        points.groupBy("population")
        .agg(*sums)
        .select("population", posexplode(starts).alias("start", "estimate"))
        .select(*fit, "estimate.*")
        .withColumn("log_det", lit(float("inf"))),
        ["population"],
    )
    for _ in range(max_steps):
        estimates = LookupTable(
            estimates.join(points)
            .groupBy(*fit, F.col("log_det").alias("before"), distance_bin)
            .agg(*sums)
            .withColumn("taken", taken)
            .filter("taken > 0")
            .groupBy(*fit, "before")
            .agg(*taken_sums)
            .select(*fit, "before", inline(array(concentrated))),
            ["population"],
        )
        if estimates.table.filter(
            F.col("before") - F.col("log_det") > _TOLERANCE
        ).isEmpty():
            break

    best = F.min(struct("log_det", "mean", "precision")).alias("best")
    raw = estimates.table.groupBy("population").agg(best).select("population", "best.*")
    final = _estimate_from_moments(
        dimensions, _consistency_factor(_REWEIGHTING_QUANTILE, dimensions)
    )
    return (
        LookupTable(raw, ["population"])
        .join(points)
        .filter(distance <= chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions))
        .groupBy("population")
        .agg(*sums)
        .select("population", inline(array(final)))
        .drop("log_det")
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of ``x`` from ``mean`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}]"
        f" * (x[{i}] - mean[{i}]) * (x[{j}] - mean[{j}])"
        for i in range(dimensions)
        for j in range(i + 1)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_quantile(probability: float, degrees: int) -> float:
    """A quantile of the chi-square distribution, by the Wilson-Hilferty approximation."""
    return degrees * _wilson_hilferty_distribution(degrees).inv_cdf(probability) ** 3


def _consistency_factor(share: float, dimensions: int) -> float:
    """By how much the innermost ``share`` of normal points understates their covariance."""
    edge = chi_square_quantile(share, dimensions)
    degrees = dimensions + 2
    return share / _wilson_hilferty_distribution(degrees).cdf(
        (edge / degrees) ** (1 / 3)
    )


def _wilson_hilferty_distribution(degrees: int) -> NormalDist:
    variance = 2 / (9 * degrees)
    return NormalDist(1 - variance, sqrt(variance))


def _moment_expressions(dimensions: int) -> dict[str, str]:
    first = {f"s{i}": f"x[{i}]" for i in range(dimensions)}
    second = {
        f"s{i}_{j}": f"x[{i}] * x[{j}]" for i in range(dimensions) for j in range(i + 1)
    }
    return {"n": "1D", **first, **second}


def _estimate_from_moments(dimensions: int, scale: float) -> Column:
    """The ``mean``, ``precision`` and ``log_det`` that belong to the sums of ``_moments``.

    Sweeping a matrix on each of its pivots in turn gives its negated inverse, and the pivots
    multiply to its determinant.
    """
    d, axes = dimensions, range(dimensions)
    mean = ", ".join(f"s{i} / n" for i in axes)
    covariance = ", ".join(
        f"{scale}D * (s{max(i, j)}_{min(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i in axes
        for j in axes
    )
    row = f"int(cell div {d})"
    col = f"cell % {d}"
    pivot = f"s.matrix[k * {d + 1}]"
    return expr(f"""
        aggregate(
            sequence(0, {d - 1}),
            struct(array({covariance}) AS matrix, 0D AS log_det),
            (s, k) -> struct(
                transform(s.matrix, (value, cell) -> CASE
                    WHEN {row} = k AND {col} = k THEN -1 / value
                    WHEN {row} = k OR {col} = k THEN value / {pivot}
                    ELSE value - s.matrix[{row} * {d} + k] * s.matrix[k * {d} + {col}] / {pivot}
                END) AS matrix,
                s.log_det + ln({pivot}) AS log_det),
            s -> struct(
                array({mean}) AS mean,
                transform(s.matrix, value -> -value) AS precision,
                s.log_det AS log_det))
    """)
