"""Predictor ranking and lookups of large effect tables."""

from __future__ import annotations

import math
import random

import pytest

from marquee.operators import effects
from marquee.plans import model_jobs


def _ranked(train: list[dict], test: list[dict], keys: list[str], lam: float) -> list[tuple]:
    """The same selection with plain dictionaries."""
    mu = sum(r["rating"] for r in train) / len(train)
    chosen: list[tuple[str, dict]] = []
    steps = []

    def predicted(row: dict, fits: list[tuple[str, dict]]) -> float | None:
        parts = [fit.get(row[key]) if row[key] is not None else None for key, fit in fits]
        return None if None in parts else mu + sum(parts)

    while len(chosen) < len(keys):
        found = []
        for place, key in enumerate(keys):
            if key in [k for k, _ in chosen]:
                continue
            left: dict = {}
            for row in train:
                guess = predicted(row, chosen)
                left.setdefault(row[key], []).append(0.0 if guess is None else row["rating"] - guess)
            fit = {level: sum(v) / (len(v) + lam) for level, v in left.items()}
            guesses = [(r["rating"], predicted(r, [*chosen, (key, fit)])) for r in test]
            errors = [(a - b) ** 2 for a, b in guesses if b is not None]
            rmse = math.sqrt(sum(errors) / len(errors)) if errors else math.inf
            found.append((round(rmse, 6), place, key, rmse, len(errors), len(test) - len(errors), fit))
        _, _, key, rmse, scored, unscored, fit = min(found, key=lambda f: f[:2])
        steps.append((key, rmse, scored, unscored))
        chosen.append((key, fit))
    return steps


def test_selection_job_ranks_all_predictors(spark, small):
    rows = model_jobs.predictor_selection(spark, small).orderBy("step").collect()
    assert [r["step"] for r in rows] == list(range(1, 8))
    assert sorted(r["key_name"] for r in rows) == sorted(model_jobs.PREDICTORS)
    curve = model_jobs.holdout_tuning_curves(spark, small).where("model = 'reg_item' and lam = 4.5").first()
    assert rows[0]["rmse"] <= curve["rmse"] + 1e-6


def test_large_effect_tables_meet_narrow_rows(spark):
    """Rows are shuffled for a large table before they carry a prediction per penalty."""
    rows = spark.createDataFrame([(i % 7, i % 5, float(i % 4)) for i in range(60)], "movie_id long, user_id long, rating double")
    model = effects.fit_effects(rows, ["movie_id", "user_id"], [0.0, 1.0, 2.0])
    model.broadcastable = [True, False]
    narrow = model.with_predictions(rows)
    plan = narrow._jdf.queryExecution().optimizedPlan().toString()
    # The innermost join, printed last, reads the plain rows.
    inner = plan[plan.rindex("Join"):]
    assert "user_id" in inner.splitlines()[0] and "_p0" not in inner
    model.broadcastable = [True, True]
    want = {tuple(r)[:3]: tuple(r)[3:] for r in model.with_predictions(rows).collect()}
    for r in narrow.collect():
        assert tuple(r)[3:] == pytest.approx(want[tuple(r)[:3]])
