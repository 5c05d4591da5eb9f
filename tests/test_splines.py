"""The spline trend against a plain penalized fit that solves for all polynomial pieces at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.operators.splines import spline_trend

KNOTS = 10


def pieces(knots: np.ndarray) -> np.ndarray:
    """Coefficients of the cubic pieces (4 for each interval) by knot value, from the spline's defining equations."""
    n = len(knots) - 1
    left, right, row = np.zeros((4 * n, 4 * n)), np.zeros((4 * n, n + 1)), 0
    for i in range(n):
        h = knots[i + 1] - knots[i]
        left[row, 4 * i], right[row, i] = 1, 1
        left[row + 1, 4 * i:4 * i + 4], right[row + 1, i + 1] = [1, h, h**2, h**3], 1
        row += 2
        if i + 1 < n:
            left[row, 4 * i:4 * i + 6] = [0, 1, 2 * h, 3 * h**2, 0, -1]
            left[row + 1, 4 * i:4 * i + 7] = [0, 0, 2, 6 * h, 0, 0, -2]
            row += 2
    left[row, 2], left[row + 1, 4 * n - 2:] = 1, [2, 6 * h]
    return np.linalg.solve(left, right)


def plain_fit(x: np.ndarray, y: np.ndarray, n: np.ndarray, at: np.ndarray) -> np.ndarray:
    knots = np.quantile(x, np.linspace(0, 1, KNOTS))
    poly = pieces(knots)

    def basis(points: np.ndarray) -> np.ndarray:
        i = np.clip(np.searchsorted(knots, points, side="right") - 1, 0, KNOTS - 2)
        u = points - knots[i]
        return np.stack([poly[4 * i + d] * u[:, None] ** d for d in range(4)]).sum(0)

    rough = np.zeros((KNOTS, KNOTS))
    for i in range(KNOTS - 1):
        h = knots[i + 1] - knots[i]
        a, m, b = (2 * poly[4 * i + 2] + 6 * poly[4 * i + 3] * u for u in (0, h / 2, h))
        rough += h / 6 * (np.outer(a, a) + 4 * np.outer(m, m) + np.outer(b, b))
    rows, best = basis(x), None
    for log_p in np.arange(-20, 30, 0.01):
        p = math.exp(log_p)
        half = (rows.T * n) @ rows + p * rough
        g = np.linalg.solve(half, (rows.T * n) @ y)
        v = (n * (y - rows @ g) ** 2).sum() + p * g @ rough @ g
        lack = (n.sum() - 2) * math.log(v) + np.linalg.slogdet(half)[1] - (KNOTS - 2) * log_p
        if best is None or lack < best[0]:
            best = lack, g
    return basis(at) @ best[1]


@pytest.mark.parametrize("noise", [0.02, 0.3])
def test_spline_equals_a_plain_penalized_fit(spark, noise):
    draw = np.random.default_rng(5)
    x = np.sort(draw.choice(np.arange(1930, 2011), 47, replace=False)).astype(float)
    n = draw.integers(1, 60, len(x)).astype(float)
    y = 3.5 + 0.4 * np.sin(x / 9) + draw.normal(0, noise, len(x))
    means = spark.createDataFrame([(int(a), float(b), int(c)) for a, b, c in zip(x, y, n)], "year int, mean double, n long")
    found = spline_trend(means, "year", "mean", "n").orderBy("point").collect()
    at = np.array([r.x for r in found])
    assert len(found) == 80 and (at[0], at[-1]) == (x[0], x[-1])
    assert [r.fit for r in found] == pytest.approx(plain_fit(x, y, n, at), abs=2e-4)


def test_exact_few_and_missing_points(spark):
    line = spark.createDataFrame([(i, 2.0 + 0.1 * i, 3) for i in range(20)], "x int, y double, n long")
    assert all(r.fit == pytest.approx(2 + 0.1 * r.x) for r in spline_trend(line, "x", "y", "n").collect())
    flat = spline_trend(line.selectExpr("x", "3.5D as y", "n"), "x", "y", "n").collect()
    assert all(r.fit == pytest.approx(3.5) for r in flat)
    few = spline_trend(line.where("x < 10"), "x", "y", "n").collect()
    assert len(few) == 80 and all(r.fit is None for r in few)
    assert spline_trend(line.where("x < 0"), "x", "y", "n").collect() == []
