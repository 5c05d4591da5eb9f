"""Smoothers, histograms, densities and approximate counts against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.operators import distributions, smoothing
from marquee.operators.quantiles import quantiles_from_counts
from marquee.plans import explore_jobs, stats_jobs


def _brute_loess(x, y, prior, g, q):
    d = np.abs(x - g)
    D = np.sort(d)[q - 1]
    w = np.where(d < D, (1 - (d / D) ** 3) ** 3, 0.0) * prior
    if q < 3 or len(set(x[w > 0])) < 3:
        return None, None
    X = np.vstack([np.ones_like(x), x - g, (x - g) ** 2]).T
    A = X.T @ (w[:, None] * X)
    coef_rows = np.linalg.solve(A, X.T * w)  # 3 x n: rows of the hat operator
    return coef_rows[0] @ y, coef_rows[0]


def _points(spark, xs, ys, ns=None):
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(xs, ys, ns or [1] * len(xs))]
    return spark.createDataFrame(rows, "x double, y double, n double")


def test_loess_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    xs = np.arange(1990, 2011, dtype=float)
    ys = 3.5 + 0.02 * (xs - 2000) + rng.normal(0, 0.05, len(xs))
    ns = rng.integers(1, 500, len(xs)).astype(float)
    for weighted in (False, True):
        out = smoothing.smooth(_points(spark, xs, ys, list(ns)), "x", "y",
                               weight="n" if weighted else None).collect()
        assert len(out) == 80
        q = int(math.floor(0.75 * len(xs)))
        for r in out:
            g = xs.min() + r["point"] * (xs.max() - xs.min()) / 79
            want, _ = _brute_loess(xs, ys, ns if weighted else np.ones_like(xs), g, q)
            assert r["x"] == pytest.approx(g)
            assert r["fit"] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_loess_reproduces_a_quadratic(spark):
    xs = np.arange(0, 30, dtype=float)
    ys = 1.0 - 0.3 * xs + 0.02 * xs ** 2
    out = smoothing.smooth(_points(spark, xs, ys), "x", "y").collect()
    for r in out:
        assert r["fit"] == pytest.approx(1.0 - 0.3 * r["x"] + 0.02 * r["x"] ** 2, abs=1e-8)


def test_loess_undefined_with_few_points(spark):
    out = smoothing.smooth(_points(spark, [1, 2, 3], [1, 2, 2]), "x", "y").collect()
    assert all(r["fit"] is None for r in out)


def test_band_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    xs = np.arange(1950, 2000, dtype=float)
    ys = 3.6 - 0.01 * (xs - 1950) + rng.normal(0, 0.1, len(xs))
    out = smoothing.smooth(_points(spark, xs, ys), "x", "y", band=True).collect()
    q = int(math.floor(0.75 * len(xs)))
    L = np.vstack([_brute_loess(xs, ys, np.ones_like(xs), g, q)[1] for g in xs])
    R = np.eye(len(xs)) - L
    RtR = R.T @ R
    d1, d2 = np.trace(RtR), np.trace(RtR @ RtR)
    sigma = math.sqrt(float(np.sum((R @ ys) ** 2)) / d1)
    t = smoothing.student_t_quantile(0.975, d1 * d1 / d2)
    for r in out:
        g = xs.min() + r["point"] * (xs.max() - xs.min()) / 79
        fit, l = _brute_loess(xs, ys, np.ones_like(xs), g, q)
        se = sigma * math.sqrt(float(np.sum(l ** 2)))
        assert r["se"] == pytest.approx(se, rel=1e-8)
        assert r["lower"] == pytest.approx(fit - t * se, rel=1e-8)


def test_student_t_quantile_known_values():
    assert smoothing.student_t_quantile(0.975, 1.0) == pytest.approx(12.706204736, rel=1e-8)
    assert smoothing.student_t_quantile(0.975, 10.0) == pytest.approx(2.228138852, rel=1e-8)
    assert smoothing.student_t_quantile(0.975, 1e6) == pytest.approx(1.959966, rel=1e-5)


def test_interpolated_quantiles_and_whiskers(spark):
    counts = spark.createDataFrame([("g", v, 1) for v in (1.0, 2.0, 3.0, 10.0)], "g string, v double, w long")
    q = quantiles_from_counts(counts, "v", "w", [0.25, 0.5, 0.75]).first()
    assert (q["q0"], q["q1"], q["q2"]) == (1.75, 2.5, 4.75)
    box = distributions.boxplot_stats(counts, "g", "v", "w").first()
    assert (box["whisker_low"], box["whisker_high"], box["n_outliers"]) == (1.0, 3.0, 1)


def test_histogram_density_integrates_to_one(spark, small):
    for job in (stats_jobs.movie_count_histogram, stats_jobs.user_count_histogram):
        rows = job(spark, small).collect()
        w = rows[0]["x_high"] - rows[0]["x_low"]
        assert sum(r["density"] * w for r in rows) == pytest.approx(1.0)
        assert [r["bin"] for r in rows] == list(range(len(rows)))


def test_histogram_of_one_value(spark):
    levels = spark.createDataFrame([(0.5, 4)], "v double, freq long")
    rows = distributions.density_histogram(levels, 30).collect()
    assert [(r["bin"], r["count"], r["density"]) for r in rows] == [(0, 4, None)]


def test_approx_counts_within_bounds(spark, medium):
    exact = explore_jobs.distinct_counts(spark, medium).first()
    approx = explore_jobs.approx_distinct_counts(spark, medium).first()
    for c in ("n_users", "n_movies", "n_titles"):
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]
    per_movie = sorted(r["n"] for r in explore_jobs.ratings_per_movie(spark, medium).collect())
    for r in explore_jobs.approx_count_quantiles(spark, medium).where("subject = 'movie'").collect():
        n = len(per_movie)
        ranks = [i for i, v in enumerate(per_movie, start=1) if v == r["value"]]
        assert ranks and min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1
