"""Jobs on empty, cold and odd raw tables, and stored state across applications."""

from __future__ import annotations

import os
import tempfile

import pytest

from marquee.plans import classifier_jobs, explore_jobs, model_jobs, stream_jobs
from marquee.plans.workspace import Workspace
from marquee.session import work_folder
from marquee.sources.ratings import clean_movie_ratings
from marquee.functions import utc_year


@pytest.fixture(scope="module")
def bare(spark, small) -> str:
    """A data folder with a catalog, no ratings, and a single survey subject."""
    folder = tempfile.mkdtemp(prefix="marquee-bare-")
    for name, rows in [("movie_lines", 10_000), ("movie_ratings", 0), ("rating_lines", 0), ("height_survey", 1)]:
        spark.read.parquet(f"{small}/{name}.parquet").limit(rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_models_without_ratings_give_no_scores(spark, bare):
    assert model_jobs.predict_ratings(spark, bare).count() == 0
    score = model_jobs.rmse_score(spark, bare).first()
    assert (score.rmse, score.n_scored) == (None, 0)
    sweep = model_jobs.lambda_sweep(spark, bare).collect()
    assert len(sweep) == 124 and all(r.rmse is None for r in sweep)
    assert all(r.rmse is None for r in model_jobs.model_item(spark, bare).collect())
    assert all(r.rmse is None for r in model_jobs.model_final(spark, bare).collect())


def test_quality_report_without_ratings_has_all_checks_at_zero(spark, bare):
    report = explore_jobs.rating_quality_report(spark, bare).collect()
    assert len(report) == 10 and all(r.n_rows == 0 for r in report)


def test_cutoff_from_one_subject_has_no_accuracy(spark, bare):
    rows = classifier_jobs.cutoff_holdout_accuracy(spark, bare).collect()
    assert len(rows) == 1 and rows[0].accuracy is None


def test_times_in_finer_units_pass_through_cleaning(spark):
    times = [1_200_000_000 * 1000**k for k in range(4)]
    raw = spark.createDataFrame([(k, 1, 3.5, t) for k, t in enumerate(times)] + [(3, 1, 4.0, times[3])],
                                "user_id long, movie_id long, rating double, rated_ts long")
    clean, _ = clean_movie_ratings(raw)
    assert sorted((r.user_id, r.rating, r.rated_ts) for r in clean.collect()) == [
        (0, 3.5, times[0]), (1, 3.5, times[1]), (2, 3.5, times[2]), (3, 4.0, times[3])]
    years = [r[0] for r in clean.orderBy("user_id").select(utc_year(clean.rated_ts)).collect()]
    assert years[0] == 2008 and years[2:] == [None, None]


def test_stored_tables_stay_in_place_when_an_application_restarts(spark, small, medium):
    configured = os.path.dirname(spark.sparkContext.getCheckpointDir())
    before = work_folder(spark, "x")
    # What Spark does at the start of an application with this setting.
    spark.sparkContext.setCheckpointDir(configured)
    assert work_folder(spark, "x") == before
    assert Workspace(spark, small).out_dir != Workspace(spark, medium).out_dir


def test_a_replaced_delivery_is_read_afresh(spark):
    path = f"{tempfile.mkdtemp(prefix='marquee-delivery-')}/rating_lines.parquet"
    counts = []
    for n in (9, 4):
        rows = spark.createDataFrame([(i, f"{i}::5::4::1290000000") for i in range(n)], "line_no long, line string")
        rows.toPandas().to_parquet(path)
        counts.append(stream_jobs.stream_rating_ingest(spark, os.path.dirname(path)).count())
    assert counts == [9, 4]
