"""Effect models: leaderboard laws, penalty choice and model selection rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marquee.operators import effects
from marquee.plans import model_jobs
from marquee.plans.workspace import Workspace

PLAIN = ["item", "item_user", "item_user_genre", "full"]


def test_best_penalty_ties_and_nulls(spark):
    curve = spark.createDataFrame([(1.0, None), (2.0, 0.5), (3.0, 0.5)], "lam double, rmse double")
    row = effects.best_penalty(curve).first()
    assert (row["lam"], row["rmse"]) == (2.0, 0.5)
    depths = spark.createDataFrame([(1, 1.0, None), (2, 1.0, None), (2, 2.0, 0.7)], "depth int, lam double, rmse double")
    found = effects.best_penalty(depths, ["depth"]).orderBy("depth").collect()
    assert [tuple(r) for r in found] == [(1, None, None), (2, 2.0, 0.7)]


def _plain_rmse(train: list, test: list, keys: list[str], lam: float) -> float:
    """Fit the effects of ``keys`` one after the other with dictionaries and score ``test``."""
    mu = sum(r["rating"] for r in train) / len(train)
    left, guesses = [r["rating"] - mu for r in train], [mu] * len(test)
    for key in keys:
        sums: dict = {}
        for r, x in zip(train, left):
            total, n = sums.get(r[key], (0.0, 0))
            sums[r[key]] = total + x, n + 1
        effect = {level: total / (n + lam) for level, (total, n) in sums.items()}
        left = [x - effect[r[key]] for r, x in zip(train, left)]
        guesses = [None if g is None or r[key] not in effect else g + effect[r[key]] for r, g in zip(test, guesses)]
    errors = [(r["rating"] - g) ** 2 for r, g in zip(test, guesses) if g is not None]
    return math.sqrt(sum(errors) / len(errors))


def test_rmse_of_every_kind_of_model_is_recomputed(spark, small):
    """One plain, one tuned, one genre-expanded and the final model against a plain fit of the same rows."""
    run = model_jobs.ModelRun.open(spark, small)
    train, test = run.train.collect(), run.test.collect()
    combo, single = model_jobs.COMBO_KEYS, model_jobs.SINGLE_GENRE_KEYS
    plain = model_jobs.model_item_user(spark, small).first()
    assert plain["rmse"] == pytest.approx(_plain_rmse(train, test, combo[:2], 0.0), rel=1e-9)
    tuned = model_jobs.model_reg_full(spark, small).first()
    assert tuned["rmse"] == pytest.approx(_plain_rmse(train, test, combo, tuned["lam"]), rel=1e-9)

    def expanded(rows: list) -> list[dict]:
        return [r.asDict() | {"genre": g} for r in rows for g in r["genres"].split("|")]

    genre = model_jobs.exploded_model_genre(spark, small).first()
    assert genre["rmse"] == pytest.approx(_plain_rmse(expanded(train), expanded(test), single[:3], 0.0), rel=1e-9)
    final = model_jobs.model_final(spark, small).first()
    want = _plain_rmse(run.working_featured.collect(), run.validation_featured.collect(), combo, final["lam"])
    assert final["rmse"] == pytest.approx(want, rel=1e-9)


def test_select_from_made_up_leaderboard(spark):
    board = spark.createDataFrame(
        [("b", "test", 0.0, 0.9, 1, 0), ("a", "test", 1.0, 0.9, 1, 0), ("c", "test", 0.0, None, 0, 1),
         ("final", "validation", 2.0, 0.8649, 1, 0)],
        "model string, eval_set string, lam double, rmse double, n_scored long, n_unscored long",
    )
    row = model_jobs.select_from_leaderboard(board).first()
    # The target is strict: a final RMSE equal to it does not pass.
    assert (row["best_model"], row["best_rmse"], row["final_rmse"], row["passes"]) == ("a", 0.9, 0.8649, False)
    better = board.replace(0.8649, 0.8648, subset=["rmse"])
    assert model_jobs.select_from_leaderboard(better).first()["passes"] is True
    no_final = board.where("eval_set = 'test'")
    assert model_jobs.select_from_leaderboard(no_final).first()["passes"] is None


def test_leaderboard_laws(spark, small):
    rows = {r["model"]: r for r in model_jobs.model_leaderboard(spark, small).collect()}
    assert set(rows) == set(PLAIN) | {f"reg_{m}" for m in PLAIN} | {"final"}
    for m in PLAIN:
        assert rows[m]["lam"] == 0.0 and rows[m]["eval_set"] == "test"
        assert rows[m]["n_unscored"] == 0
        assert rows[f"reg_{m}"]["rmse"] <= rows[m]["rmse"] + 1e-12
        assert rows[f"reg_{m}"]["lam"] in effects.LAMBDA_GRID
    assert rows["final"]["eval_set"] == "validation"


def test_sweep_point_equals_separate_fit(spark, small):
    from marquee.plans.model_jobs import COMBO_KEYS, time_split
    from marquee.plans.workspace import Workspace

    train, test = time_split(Workspace(spark, small))
    grid = effects.fit_effects(train, COMBO_KEYS, [0.0, 3.0])
    alone = effects.fit_effects(train, COMBO_KEYS, [3.0])
    a = {r["lam"]: r["rmse"] for r in effects.sweep_scores(grid, test, 4).collect()}
    b = effects.rmse_score(effects.predict(alone, test)).first()["rmse"]
    assert abs(a[3.0] - b) < 1e-12


EXPLODED = ["exploded_item_user_genre", "exploded_full"]


def test_exploded_leaderboard_laws(spark, small):
    rows = {r["model"]: r for r in model_jobs.exploded_model_leaderboard(spark, small).collect()}
    tuned = {"exploded_reg_item_user_genre": "exploded_item_user_genre", "exploded_reg_full": "exploded_full"}
    assert set(rows) == set(EXPLODED) | set(tuned) | {"exploded_final"}
    for m in EXPLODED:
        assert rows[m]["lam"] == 0.0 and rows[m]["eval_set"] == "test" and rows[m]["n_unscored"] == 0
    for reg, plain in tuned.items():
        assert rows[reg]["rmse"] <= rows[plain]["rmse"] + 1e-12
    final = rows["exploded_final"]
    assert final["eval_set"] == "validation" and final["lam"] == rows["exploded_reg_full"]["lam"]
    # The one-model jobs read the same fits and give the same rows.
    alone = model_jobs.exploded_model_reg_full(spark, small).first()
    assert (alone["lam"], alone["rmse"]) == (rows["exploded_reg_full"]["lam"], rows["exploded_reg_full"]["rmse"])


def test_extended_fit_equals_fresh_fit(spark, small):
    from marquee.plans.model_jobs import COMBO_KEYS, ModelRun

    run = ModelRun.open(spark, small)
    grown = run.fit(False, 2, run.grid)
    grown = run.fit(False, 4, run.grid)
    fresh = effects.fit_effects(run.train, COMBO_KEYS, run.grid)
    assert grown.keys == COMBO_KEYS and abs(grown.mu - fresh.mu) < 1e-12
    for key, a, b in zip(COMBO_KEYS, grown.tables, fresh.tables):
        diff = a.join(b.select(key, *[b[f"b{i}"].alias(f"f{i}") for i in range(len(run.grid))]), key, "full")
        worst = diff.selectExpr(
            f"max(greatest({', '.join(f'abs(b{i} - f{i})' for i in range(len(run.grid)))})) AS d",
            f"count_if(b0 IS NULL OR f0 IS NULL) AS missing",
        ).first()
        assert worst["missing"] == 0 and worst["d"] < 1e-9, key


def test_shuffle_joins_give_the_broadcast_results(spark, small):
    from marquee.plans.model_jobs import COMBO_KEYS, time_split
    from marquee.plans.workspace import Workspace

    train, test = time_split(Workspace.open(spark, small))
    lams = [0.0, 2.5]
    wide = effects.fit_effects(train, COMBO_KEYS, lams)
    # A zero row limit fails every size check, so each lookup is a shuffle join.
    narrow = effects.fit_effects(train, COMBO_KEYS, lams, max_broadcast_rows=0)
    assert all(wide.broadcastable) and not any(narrow.broadcastable)
    a = {(r["lam"]): (r["rmse"], r["n_scored"]) for r in effects.sweep_scores(wide, test, 4).collect()}
    b = {(r["lam"]): (r["rmse"], r["n_scored"]) for r in effects.sweep_scores(narrow, test, 4).collect()}
    assert a.keys() == b.keys()
    for lam in a:
        assert a[lam][1] == b[lam][1] and abs(a[lam][0] - b[lam][0]) < 1e-9


def test_weighted_expanded_fit_equals_fit_on_expanded_rows(spark, small):
    from marquee.plans.model_jobs import SINGLE_GENRE_KEYS, ModelRun, fit_expanded

    run = ModelRun.open(spark, small)
    lams = [0.0, 4.5]
    direct = effects.fit_effects(run.train_genre, SINGLE_GENRE_KEYS, lams)
    weighted = fit_expanded(run.train, run.train_genre, SINGLE_GENRE_KEYS, lams)
    assert weighted.n_train == direct.n_train and abs(weighted.mu - direct.mu) < 1e-12
    for key, a, b in zip(SINGLE_GENRE_KEYS, weighted.tables, direct.tables):
        diff = a.join(b.select(key, b["n"].alias("fn"), b["b0"].alias("f0"), b["b1"].alias("f1")), key, "full")
        worst = diff.selectExpr(
            "max(greatest(abs(b0 - f0), abs(b1 - f1))) AS d",
            "count_if(b0 IS NULL OR f0 IS NULL OR n <> fn) AS off",
        ).first()
        assert worst["off"] == 0 and worst["d"] < 1e-9, key


def test_expanded_models_store_no_row_per_genre(spark, small, tmp_path):
    from marquee.plans.workspace import Workspace

    ws = Workspace(spark, small, str(tmp_path))
    run = model_jobs.ModelRun(ws, [0.0, 4.5])
    assert run.final(exploded=True)[0].first()["n_scored"] > run.validation_featured.count()
    n_rows = ws.clean_ratings.count()
    for table in (p for p in tmp_path.iterdir() if p.name != "quarantine"):
        assert spark.read.parquet(*map(str, table.glob("snapshot=*"))).count() <= n_rows, table.name


def test_sums_of_few_combinations_come_from_a_bounded_number_of_tasks(spark):
    rows = spark.range(4000).select((F.col("id") % 7).alias("movie_id"), (F.col("id") % 5).alias("age_years"),
                                    (F.col("id") % 9 / 2 + 0.5).alias("rating")).repartition(400)
    model = effects.fit_effects(rows, ["movie_id"], [0.0, 2.0])
    sums = effects.left_sums(model, rows, ["age_years"], few=True)
    most = max(effects.LEAST_SUMMING_TASKS, effects.SUMMING_WAVES * spark.sparkContext.defaultParallelism)
    assert f"Coalesce {most}" in sums._jdf.queryExecution().toString()
    wanted = {r.age_years: r for r in effects.left_sums(model, rows, ["age_years"]).collect()}
    for r in sums.collect():
        assert r.n == wanted[r.age_years].n == 800
        assert abs(r._s1 - wanted[r.age_years]._s1) < 1e-9


def test_first_effects_come_from_a_bounded_number_of_tasks(spark, monkeypatch):
    rows = spark.range(4000).select((F.col("id") % 7).alias("movie_id"), (F.col("id") % 9 / 2 + 0.5).alias("rating")).repartition(400)
    plans, cut = [], effects.cut_lineage
    monkeypatch.setattr(effects, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().toString()) or cut(df))
    model = effects.fit_effects(rows, ["movie_id"], [0.0])
    assert len(plans) == 1 and "Coalesce" in plans[0]
    assert sum(r["n"] for r in model.tables[0].collect()) == 4000


def test_user_sums_are_not_shuffled_with_a_column_per_penalty(spark):
    rows = spark.range(4000).select((F.col("id") % 70).alias("movie_id"), (F.col("id") % 110).alias("user_id"),
                                    (F.col("id") % 9 / 2 + 0.5).alias("rating"))
    large = effects.fit_effects(rows, ["movie_id"], [0.0, 2.0], max_broadcast_rows=0)
    sums = effects.left_sums(large, rows, ["user_id"])
    plan = sums._jdf.queryExecution().executedPlan().toString()
    by_user = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(by_user) == 1 and "REPARTITION_BY_COL" in by_user[0]
    small = effects.fit_effects(rows, ["movie_id"], [0.0, 2.0])
    wanted = {r.user_id: r for r in effects.left_sums(small, rows, ["user_id"]).collect()}
    found = sums.collect()
    assert len(found) == len(wanted) == 110
    for r in found:
        assert r.n == wanted[r.user_id].n and abs(r._s1 - wanted[r.user_id]._s1) < 1e-9


def _noted_fits(monkeypatch) -> list:
    """The penalties of every fit that is started from now on."""
    fitted, start = [], effects.start_fit

    def noted(train, lams, *args, **kwargs):
        fitted.append(list(lams))
        return start(train, lams, *args, **kwargs)

    monkeypatch.setattr(effects, "start_fit", noted)
    return fitted


def test_time_based_predictions_fit_the_chosen_penalty_alone(spark, small, monkeypatch):
    fitted = _noted_fits(monkeypatch)
    model_jobs.time_split_model(Workspace(spark, small))
    assert fitted == [[model_jobs.CHOSEN_LAMBDA]]


def test_a_plain_model_is_fitted_without_the_grid(spark, small, monkeypatch):
    fitted = _noted_fits(monkeypatch)
    run = model_jobs.ModelRun(Workspace(spark, small))
    alone = run.plain(False, 4, "full").first()
    assert fitted == [[0.0]]
    run.curve(False, 4)
    assert run.plain(False, 4, "full").first()["rmse"] == pytest.approx(alone["rmse"], rel=1e-12)
