"""Seeded holdouts: exact sizes per stratum, repeatability and the cold-row laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marquee.operators import splits
from marquee.plans import classifier_jobs, model_jobs
from marquee.plans.workspace import Workspace


def _sizes(flagged, stratum="stratum"):
    rows = flagged.groupBy(stratum).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("held_out").cast("int")).alias("k")
    ).collect()
    return {r[stratum]: (r["n"], r["k"]) for r in rows}


def test_quantile_split_exact_sizes_and_repeatable(spark, small):
    featured = Workspace(spark, small).featured
    out = model_jobs.split_by_quantile(spark, small)
    assert out.count() == featured.count()
    for n, k in _sizes(out).values():
        assert k == math.ceil(n * 0.2)
    a = splits.stratified_holdout(featured.repartition(3), "rating", ["user_id", "movie_id"], 0.2, 110)
    b = splits.stratified_holdout(featured.repartition(11), "rating", ["user_id", "movie_id"], 0.2, 110)
    pick = lambda df: {(r[0], r[1]) for r in df.where("held_out").select("user_id", "movie_id").collect()}
    assert pick(a) == pick(b)
    c = splits.stratified_holdout(featured, "rating", ["user_id", "movie_id"], 0.2, 111)
    assert pick(a) != pick(c)


def test_bucket_resolution_does_not_change_the_rows(spark, small):
    featured = Workspace(spark, small).featured
    _, stratum, n_rows = splits.quantile_strata(featured, "rating")
    assert n_rows == featured.where("rating IS NOT NULL").count()
    pick = lambda df: {(r[0], r[1]) for r in df.where("held_out").select("user_id", "movie_id").collect()}
    keys = ["user_id", "movie_id"]
    coarse = splits.held_out_flags(featured, stratum, keys, 0.2, 110, n_rows=1)
    fine = splits.held_out_flags(featured, stratum, keys, 0.2, 110)
    assert splits.bucket_bits(1) == 8 and splits.bucket_bits(None) == 20
    assert pick(coarse) == pick(fine)


def test_buckets_are_far_fewer_than_the_rows():
    # Each task sends a count per bucket, so fine buckets would send nearly as many counts as rows.
    for n_rows in (10**7, 10**8, 10**9):
        assert 30_000 <= n_rows / 2 ** splits.bucket_bits(n_rows) <= 70_000


def test_unseen_levels_are_found_in_a_bounded_number_of_tasks(spark):
    rows = spark.range(3000).select((F.col("id") % 50).alias("movie_id"), (F.col("id") % 50 == 7).alias("held_out")).repartition(400)
    found = splits._unseen(rows, "movie_id")
    assert "Coalesce" in found._jdf.queryExecution().toString()
    assert [r["movie_id"] for r in found.collect()] == [7]


def test_split_sizes_on_made_up_strata(spark):
    # Made-up classes of 5 and 1 rows: 3 and 1 held out at p = 0.5.
    df = spark.createDataFrame(
        [(i, "a", float(i)) for i in range(5)] + [(9, "b", 1.0)], "id long, label string, x double"
    )
    out = splits.class_holdout(df, "label", ["id"], 0.5, 2007)
    got = {r["label"]: r["k"] for r in out.groupBy("label").agg(F.sum(F.col("held_out").cast("int")).alias("k")).collect()}
    assert got == {"a": 3, "b": 1}


def test_strata_on_a_single_value(spark):
    df = spark.createDataFrame([(i, 4.0) for i in range(7)], "id long, rating double")
    out = splits.stratified_holdout(df, "rating", ["id"], 0.2, 1)
    assert _sizes(out) == {1: (7, 2)}


def test_validation_split_laws(spark, small):
    split = model_jobs.holdout_return_cold(spark, small)
    clean = Workspace(spark, small).clean_ratings
    assert split.count() == clean.count()
    work = split.where("split = 'working'")
    val = split.where("split = 'validation'")
    for key in ("user_id", "movie_id"):
        assert val.join(work.select(key).distinct(), key, "left_anti").count() == 0
    cold = model_jobs.cold_holdout_rows(spark, small)
    assert cold.join(val, ["user_id", "movie_id"]).count() == 0
    assert set(r[0] for r in cold.select("reason").distinct().collect()) <= {"user", "movie", "both"}
    strata = _sizes(splits.stratified_holdout(clean, "rating", ["user_id", "movie_id"], 0.1, 675))
    assert val.count() + cold.count() == sum(k for _, k in strata.values())


def test_test_split_laws(spark, small):
    split = model_jobs.holdout_drop_cold(spark, small)
    train = split.where("split = 'train'")
    test = split.where("split = 'test'")
    for key in ("user_id", "movie_id"):
        assert test.join(train.select(key).distinct(), key, "left_anti").count() == 0
    assert split.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0


def test_class_split_exact(spark, small):
    out = classifier_jobs.split_by_class(spark, small)
    for n, k in _sizes(out, "label").values():
        assert k == math.ceil(n * 0.5)


def test_workspace_is_shared_until_the_raw_files_change(spark, small, scratch):
    import os

    import pyarrow.parquet as pq

    from marquee.plans.workspace import RAW_TABLES

    folder = os.path.join(scratch, "workspace-reuse")
    os.makedirs(folder)
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(small, f"{name}.parquet"))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    first = Workspace.open(spark, folder)
    assert Workspace.open(spark, folder) is first
    n_before = first.clean_ratings.count()
    # Rewrite the rating events with their first half only: a new workspace derives new tables.
    path = os.path.join(folder, "movie_ratings.parquet")
    table = pq.read_table(path)
    pq.write_table(table.slice(0, table.num_rows // 2), path)
    second = Workspace.open(spark, folder)
    assert second is not first
    assert second.clean_ratings.count() < n_before
