"""The height cutoff classifier: laws of the baseline, the sweep and the tuned cutoff."""

from __future__ import annotations

import math

from marquee.plans import classifier_jobs


def test_random_baseline_bounds(spark, medium):
    rows = classifier_jobs.random_baseline(spark, medium).collect()
    m = len(rows)
    male = sum(r["guess"] == "Male" for r in rows) / m
    hits = sum(r["hit"] for r in rows) / m
    assert abs(male - 0.5) <= 4 / math.sqrt(m)
    assert abs(hits - 0.5) <= 4 / math.sqrt(m)
    held = classifier_jobs.split_by_class(spark, medium).where("held_out").count()
    assert m == held


def test_sweep_and_best_cutoff(spark, small):
    sweep = classifier_jobs.cutoff_sweep(spark, small).collect()
    train = classifier_jobs.split_by_class(spark, small).where("not held_out").count()
    assert [r["cutoff"] for r in sweep] == [float(c) for c in range(61, 71)]
    assert all(r["n"] == train and 0 <= r["accuracy"] <= 1 for r in sweep)
    best = classifier_jobs.best_cutoff(spark, small).first()
    top = max(r["accuracy"] for r in sweep)
    assert best["accuracy"] == top
    assert best["cutoff"] == min(r["cutoff"] for r in sweep if r["accuracy"] == top)
    run = classifier_jobs.cutoff_classifier_run(spark, small).first()
    assert run["best_cutoff"] == best["cutoff"] and 61 <= run["best_cutoff"] <= 70
    fixed = classifier_jobs.threshold_classify(spark, small).first()["accuracy"]
    assert run["fixed_accuracy"] == fixed


def test_accuracy_on_held_out_rows_is_recomputed(spark, small):
    found = classifier_jobs.cutoff_holdout_accuracy(spark, small).first()
    split = classifier_jobs.split_by_class(spark, small)
    heights = classifier_jobs.load_height_survey(spark, small).select("subject_id", "height")
    held = split.where("held_out").join(heights, "subject_id").select("label", heights["height"]).collect()
    right = sum((r["height"] > found["cutoff"]) == (r["label"] == "Male") for r in held)
    assert found["cutoff"] == classifier_jobs.best_cutoff(spark, small).first()["cutoff"]
    assert found["n"] == len(held) and found["accuracy"] == right / len(held)
