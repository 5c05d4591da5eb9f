"""Penalized spline trends over all rows, with the smoothness chosen from the data.

The curve is a natural cubic spline, given by its values at a few knots.  At
any x it is a combination of four terms of the interval that holds x, so Spark
only has to sum the products of these terms and of y per interval.  The fit and
the choice of the penalty then work on matrices as large as the number of knots.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOTS = 10
SCHEMA = "point int, x double, fit double"
# Residuals below this share of the variation are rounding errors.
_EXACT = 1e-12


def _curvature(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second derivatives at the knots, and the integral of their square, as matrices of the knot values."""
    h, inner = np.diff(knots), len(knots) - 2
    slopes = np.zeros((inner, inner + 2))
    widths = np.diag((h[:-1] + h[1:]) / 3) + np.diag(h[1:-1] / 6, 1) + np.diag(h[1:-1] / 6, -1)
    for i in range(inner):
        slopes[i, i:i + 3] = 1 / h[i], -1 / h[i] - 1 / h[i + 1], 1 / h[i + 1]
    second = np.linalg.solve(widths, slopes)
    return np.vstack([np.zeros(inner + 2), second, np.zeros(inner + 2)]), slopes.T @ second


def _terms(a, b, width):
    """What the knot values and second derivatives at both ends of an interval count for, a and b being shares."""
    return [a, b, (a * a * a - a) * width * width / 6, (b * b * b - b) * width * width / 6]


def _spread(second: np.ndarray, i: int) -> np.ndarray:
    """The four terms of interval i as combinations of all knot values."""
    unit = np.eye(len(second))
    return np.array([unit[i], unit[i + 1], second[i], second[i + 1]])


def _smoothest(gram: np.ndarray, target: np.ndarray, squares: float, n: float, penalty: np.ndarray) -> np.ndarray:
    """The knot values at the penalty of highest restricted likelihood."""
    root = np.linalg.cholesky(gram)
    turned = np.linalg.solve(root, np.linalg.solve(root, penalty).T)
    rough, axes = np.linalg.eigh((turned + turned.T) / 2)
    # Constants and straight lines are never penalized.
    rough = np.concatenate(([0.0, 0.0], rough[2:]))
    z = axes.T @ np.linalg.solve(root, target)
    exact = squares - z @ z

    def lack(log_p: np.ndarray) -> np.ndarray:
        p = np.exp(log_p)[:, None] * rough
        left = exact + (z * z * p / (1 + p)).sum(1)
        return (n - 2) * np.log(left) + np.log1p(p).sum(1) - (len(rough) - 2) * log_p

    p = 0.0
    if exact > _EXACT * squares:
        low, high = -np.log(rough[-1]) - 25, -np.log(rough[2]) + 25
        for _ in range(12):
            steps = np.linspace(low, high, 401)
            best = int(np.argmin(lack(steps)))
            low, high = steps[max(best - 1, 0)], steps[min(best + 1, 400)]
        p = np.exp((low + high) / 2)
    return np.linalg.solve(root.T, axes @ (z / (1 + p * rough)))


def spline_trend(means: DataFrame, x: str, y: str, weight: str, n_knots: int = KNOTS, n_grid: int = 80) -> DataFrame:
    """point, x and fit: the spline through ``y`` at ``n_grid`` even steps from the first to the last x.

    ``means`` has one row per distinct x, which stands for ``weight`` rows.  The
    knots are evenly spaced quantiles of the distinct x.  With as many distinct
    x as knots or fewer, fit is null; without any there are no rows.
    """
    spark = means.sparkSession
    rows = means.select(F.col(x).cast("double").alias("x"), F.col(y).alias("y"), F.col(weight).cast("double").alias("n")).where(
        "x is not null and y is not null")
    steps = F.array(*[F.lit(i / (n_knots - 1)) for i in range(n_knots)])
    about = rows.agg(F.count("*").alias("points"), F.percentile("x", steps).alias("knots"), F.sum("n").alias("n"),
                     (F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("mean")).first()
    if not about["points"]:
        return spark.createDataFrame([], SCHEMA)
    knots = np.array(about["knots"])
    grid = np.linspace(knots[0], knots[-1], n_grid)
    if about["points"] <= n_knots:
        return spark.createDataFrame([(i, float(at), None) for i, at in enumerate(grid)], SCHEMA)

    inside = sum((F.when(F.col("x") >= float(k), 1).otherwise(0) for k in knots[1:-1]), F.lit(0))
    opens, closes = (F.element_at(F.array(*[F.lit(float(k)) for k in ks]), F.col("i") + 1) for ks in (knots[:-1], knots[1:]))
    width = closes - opens
    terms = [*_terms((closes - F.col("x")) / width, (F.col("x") - opens) / width, width), F.col("y") - about["mean"]]
    named = rows.withColumn("i", inside).select("i", "n", *[t.alias(f"t{j}") for j, t in enumerate(terms)])
    pairs = [(j, k) for j in range(5) for k in range(j, 5)]
    sums = named.groupBy("i").agg(*[F.sum(F.col("n") * F.col(f"t{j}") * F.col(f"t{k}")).alias(f"s{j}{k}") for j, k in pairs])

    second, penalty = _curvature(knots)
    gram, target, squares = np.zeros((n_knots, n_knots)), np.zeros(n_knots), 0.0
    for r in sums.collect():
        products = np.zeros((5, 5))
        for j, k in pairs:
            products[j, k] = products[k, j] = r[f"s{j}{k}"]
        spread = _spread(second, r["i"])
        gram += spread.T @ products[:4, :4] @ spread
        target += spread.T @ products[:4, 4]
        squares += products[4, 4]
    values = _smoothest(gram, target, squares, about["n"], penalty) if squares > 0 else np.zeros(n_knots)

    fits = []
    for i, at in enumerate(grid):
        k = min(int(np.searchsorted(knots, at, side="right")) - 1, n_knots - 2)
        h = knots[k + 1] - knots[k]
        shares = np.array(_terms((knots[k + 1] - at) / h, (at - knots[k]) / h, h))
        fits.append((i, float(at), float(about["mean"] + shares @ _spread(second, k) @ values)))
    return spark.createDataFrame(fits, SCHEMA)
