"""Rating-model jobs: seeded holdouts, effect fits, penalty sweeps, the leaderboard and the final score.

The workflow:

1. validation split (10%, seed 675) on the cleaned ratings, before features;
   held-out rows with a user or movie unseen in the rest go back to work;
2. features and the age filter on working and validation rows alike;
3. inner split (20%, seed 110) of the featured working rows into train and
   test, dropping test rows with an unseen user or movie;
4. models of depth 1 to 4 (movie, user, genres, age) fitted on train for
   the whole penalty grid at once and scored on test;
5. the full model refitted on all featured working rows with its tuned
   penalty and scored once on validation, which no fit or choice has seen.

The genre-expanded variant runs the same steps on rows expanded to one per
single genre, with the single genre as the third key.  What the movie and user
effects leave is summed per genre combination and age first, and these sums are
expanded in place of the rows.

The splits are stored without titles; features are otherwise joined to the
ratings wherever they are read.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import effects, splits
from marquee.operators.features import featured_ratings as build_features
from marquee.operators.features import genre_long
from marquee.operators.selection import rank_predictors
from marquee.plans.workspace import Workspace
from marquee.session import attach, cut_lineage
from marquee.sources.sinks import read_table

PAIR = ["user_id", "movie_id"]
COMBO_KEYS = ["movie_id", "user_id", "genres", "age_years"]
SINGLE_GENRE_KEYS = ["movie_id", "user_id", "genre", "age_years"]
VALIDATION_SEED, VALIDATION_SHARE = 675, 0.1
TEST_SEED, TEST_SHARE = 110, 0.2
CHOSEN_LAMBDA = 4.5
PREDICTORS = ["genres", "release_year", "rating_year", "movie_id", "user_id", "title", "age_years"]
TARGET_RMSE = 0.86490

PLAIN_NAMES = {1: "item", 2: "item_user", 3: "item_user_genre", 4: "full"}
EXPLODED_NAMES = {3: "exploded_item_user_genre", 4: "exploded_full"}
EXPLODED_REG_NAMES = {3: "exploded_reg_item_user_genre", 4: "exploded_reg_full"}
RESULT_SCHEMA = "model string, lam double, rmse double, n_scored bigint, n_unscored bigint"

def genre_count() -> Column:
    """How many rows a rating becomes when expanded to one row per single genre."""
    return F.size(F.split(F.col("genres"), r"\|"))


def expanded_sums(model: effects.EffectsModel, rows: DataFrame, squares: bool = False) -> DataFrame:
    """Stored sums per single genre and age of what the movie and user effects leave of the genre-expanded rows."""
    sums = cut_lineage(effects.left_sums(model, rows, ["genres", "age_years"], depth=2, squares=squares, few=True))
    return genre_long(sums, [c for c in sums.columns if c != "genres"])


def extend_expanded(model: effects.EffectsModel, per_rating: DataFrame, expanded: DataFrame | None,
                    keys: list[str]) -> effects.EffectsModel:
    """Fit ``model`` up to ``keys`` on genre-expanded rows without expanding before the genre key.

    The keys ahead of ``genre`` (movie, user) are the same on every expanded
    row of a rating, and so are their predictions, so their sums over the
    expanded rows equal sums over the rating rows weighted by the genre
    count.  Those effects are fitted on ``per_rating``, a fraction of the
    rows.  ``genre`` and the keys after it are fitted on ``expanded`` or, if it
    is None, on the expanded sums of ``per_rating``.
    """
    lead = keys[:keys.index("genre")] if "genre" in keys else list(keys)
    if len(model.keys) < len(lead):
        effects.extend_fit(model, per_rating, lead, weight=genre_count())
    if len(model.keys) < len(keys):
        if expanded is None:
            effects.fit_sums(model, expanded_sums(model, per_rating.where("rating is not null and not isnan(rating)")), SINGLE_GENRE_KEYS[2:])
        else:
            effects.extend_fit(model, expanded, keys)
    return model


def fit_expanded(per_rating: DataFrame, expanded: DataFrame | None, keys: list[str],
                 lams: list[float]) -> effects.EffectsModel:
    """Effects of ``keys`` on the genre-expanded rows of ``per_rating``; see :func:`extend_expanded`."""
    model = effects.start_fit(per_rating, lams, weight=genre_count())
    return extend_expanded(model, per_rating, expanded, keys)


def left_of_test(model: effects.EffectsModel, test: DataFrame, exploded: bool = False) -> DataFrame:
    """Stored sums of what the movie and user effects leave of the test rows, for scoring any deeper model."""
    if exploded:
        return expanded_sums(model, test, squares=True)
    return cut_lineage(effects.left_sums(model, test, COMBO_KEYS[2:], depth=2, squares=True, few=True))


class ModelRun:
    """The splits and fits of one model workflow run, each computed once and stored.

    One run is kept per workspace and grid (``ModelRun.open``), so the jobs of
    a session share its splits, its grid fits and its tuning curves.
    """

    def __init__(self, ws: Workspace, grid: list[float] | None = None):
        self.ws = ws
        self.spark = ws.spark
        self.grid = list(grid or effects.LAMBDA_GRID)
        self._grid_models: dict[bool, effects.EffectsModel] = {}
        self._curves: dict[tuple[bool, int], DataFrame] = {}
        self._finals: dict[bool, tuple] = {}
        self._left: dict[bool, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str, grid: list[float] | None = None) -> "ModelRun":
        ws = Workspace.open(spark, folder)
        g = tuple(grid or effects.LAMBDA_GRID)
        return ws.memo(("model_run", g), lambda: cls(ws, list(g)))

    # ---- splits ----------------------------------------------------------
    @cached_property
    def validation_split(self) -> DataFrame:
        """Every cleaned rating with split 'validation' or 'working' and its cold flags."""
        flagged = splits.holdout_return_cold(
            self.ws.clean_ratings, PAIR, "rating", VALIDATION_SHARE, VALIDATION_SEED, PAIR
        )
        return self.ws.store(flagged, "validation_split")

    @cached_property
    def working_featured(self) -> DataFrame:
        rows = self.validation_split.where(F.col("split") == "working").select(
            "user_id", "movie_id", "rating", "rated_ts"
        )
        return build_features(rows, self.ws.catalog)

    @cached_property
    def validation_featured(self) -> DataFrame:
        rows = self.validation_split.where(F.col("split") == "validation").select(
            "user_id", "movie_id", "rating", "rated_ts"
        )
        return build_features(rows, self.ws.catalog)

    @cached_property
    def inner_split(self) -> DataFrame:
        """Featured working rows with split 'train' or 'test'; cold test rows are dropped."""
        flagged = splits.holdout_drop_cold(
            self.working_featured, PAIR, "rating", TEST_SHARE, TEST_SEED, PAIR
        )
        # Titles would take more room than all other columns; they follow from the movie.
        return self.ws.store(flagged.drop("_seen_user_id", "_seen_movie_id", "title", "rated_ts"), "inner_split")

    @property
    def train(self) -> DataFrame:
        return self.inner_split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.inner_split.where(F.col("split") == "test")

    @cached_property
    def train_genre(self) -> DataFrame:
        return genre_long(self.train)

    # ---- fits and sweeps -------------------------------------------------
    def fit(self, exploded: bool, depth: int, lams: list[float]) -> effects.EffectsModel:
        """Effects of the first ``depth`` keys on train for every penalty in ``lams``.

        Fits over the run's grid are kept and extended key by key: a deeper
        model reuses the shallower one's effect tables, which are final.
        """
        # One pass over the rows serves the third and the fourth key.
        keys = (SINGLE_GENRE_KEYS if exploded else COMBO_KEYS)[:depth if depth < 3 else 4]
        if list(lams) != self.grid:
            return fit_expanded(self.train, None, keys, lams) if exploded else effects.fit_effects(self.train, keys, lams)
        model = self._grid_models.get(exploded)
        if model is None:
            weight = genre_count() if exploded else None
            model = self._grid_models[exploded] = effects.start_fit(self.train, self.grid, weight=weight)
        if len(model.keys) < len(keys):
            if exploded:
                extend_expanded(model, self.train, None, keys)
            else:
                effects.extend_fit(model, self.train, keys)
        return model

    def _score(self, model: effects.EffectsModel, exploded: bool, depth: int, left: dict[bool, DataFrame]) -> DataFrame:
        if depth == 1:
            return effects.sweep_scores(model, self.test, depth)
        if exploded not in left:
            left[exploded] = left_of_test(model, self.test, exploded)
        return effects.score_sums(model, left[exploded], depth, fitted=2)

    def curve(self, exploded: bool, depth: int, lams: list[float] | None = None) -> DataFrame:
        """(depth, lam, rmse, n_scored, n_unscored) on test for every penalty."""
        if lams is not None and list(lams) != self.grid:
            return self._score(self.fit(exploded, depth, lams), exploded, depth, {})
        if (exploded, depth) not in self._curves:
            c = self._score(self.fit(exploded, depth, self.grid), exploded, depth, self._left)
            name = f"{'exploded_' if exploded else ''}test_curve_depth{depth}"
            self._curves[(exploded, depth)] = self.ws.store(c, name)
        return self._curves[(exploded, depth)]

    def curves(self, exploded: bool, depths: tuple[int, ...] = (4, 3, 2, 1)) -> dict[int, DataFrame]:
        """The curve of every depth; the deepest comes first, as its fit serves the others."""
        return {depth: self.curve(exploded, depth) for depth in depths}

    def plain(self, exploded: bool, depth: int, name: str) -> DataFrame:
        """The unpenalized model: the grid curve's lam = 0 row if that curve is there, else fitted on its own.

        A fit for one penalty keeps a single effect per user, not one for every penalty of the grid.
        """
        there = 0.0 in self.grid and (exploded, depth) in self._curves
        c = self.curve(exploded, depth, None if there else [0.0])
        c = c.where(F.col("lam") == 0.0)
        return c.select(F.lit(name).alias("model"), "lam", "rmse", "n_scored", "n_unscored")

    def tuned(self, exploded: bool, depth: int, name: str) -> DataFrame:
        best = effects.best_penalty(self.curve(exploded, depth))
        return best.select(F.lit(name).alias("model"), "lam", "rmse", "n_scored", "n_unscored")

    def final(self, exploded: bool = False) -> tuple[DataFrame, effects.EffectsModel, DataFrame]:
        """Tune the full model on the inner split, refit on all working rows, score validation.

        Returns (one-row score, refitted model, tuning curve); computed once per run.
        """
        if exploded not in self._finals:
            self._finals[exploded] = self._final(exploded)
        return self._finals[exploded]

    def _final(self, exploded: bool) -> tuple[DataFrame, effects.EffectsModel, DataFrame]:
        curve = self.curve(exploded, 4).select("lam", "rmse")
        lam = effects.best_penalty(curve).first()["lam"]
        if lam is None:  # no test rows to tune on
            lam = 0.0
        if exploded:
            model = fit_expanded(self.working_featured, None, SINGLE_GENRE_KEYS, [float(lam)])
        else:
            model = effects.fit_effects(self.working_featured, COMBO_KEYS, [float(lam)])
        prefix = "exploded_final_effects" if exploded else "final_effects"
        self.ws.store(model.effect_rows(0), prefix)
        self.ws.store(
            self.spark.createDataFrame([(model.mu, int(model.n_train), float(lam))],
                                       "mu double, n bigint, lam double"),
            f"{prefix}_mu",
        )
        left = left_of_test(model, self.validation_featured, exploded)
        score = effects.score_sums(model, left, 4, fitted=2).select(
            F.lit("exploded_final" if exploded else "final").alias("model"),
            F.lit(float(lam)).alias("lam"), "rmse", "n_scored", "n_unscored",
        )
        score = self.ws.store(score, "exploded_validation_score" if exploded else "validation_score")
        return score, model, curve


# ---- one-model jobs ----------------------------------------------------------

def model_item(spark: SparkSession, folder: str) -> DataFrame:
    """Movie effect, scored on the seeded test set."""
    return ModelRun.open(spark, folder).plain(False, 1, "item")


def model_item_user(spark: SparkSession, folder: str) -> DataFrame:
    """Movie and user effects, scored on the seeded test set."""
    return ModelRun.open(spark, folder).plain(False, 2, "item_user")


def model_item_user_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Movie, user and genre-combination effects, scored on the seeded test set."""
    return ModelRun.open(spark, folder).plain(False, 3, "item_user_genre")


def model_full(spark: SparkSession, folder: str) -> DataFrame:
    """Movie, user, genre-combination and age effects, scored on the seeded test set."""
    return ModelRun.open(spark, folder).plain(False, 4, "full")


def model_reg_item(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken movie effect with its penalty tuned on the test set."""
    return ModelRun.open(spark, folder).tuned(False, 1, "reg_item")


def model_reg_item_user(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken movie and user effects with one tuned penalty."""
    return ModelRun.open(spark, folder).tuned(False, 2, "reg_item_user")


def model_reg_item_user_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken movie, user and genre-combination effects with one tuned penalty."""
    return ModelRun.open(spark, folder).tuned(False, 3, "reg_item_user_genre")


def model_reg_full(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken movie, user, genre-combination and age effects with one tuned penalty."""
    return ModelRun.open(spark, folder).tuned(False, 4, "reg_full")


def model_final(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: split, features, tune, refit on all working rows, score validation once."""
    score, _, _ = ModelRun.open(spark, folder).final(exploded=False)
    return score


def exploded_model_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Movie, user and single-genre effects on genre-expanded rows."""
    return ModelRun.open(spark, folder).plain(True, 3, "exploded_item_user_genre")


def exploded_model_full(spark: SparkSession, folder: str) -> DataFrame:
    """Movie, user, single-genre and age effects on genre-expanded rows."""
    return ModelRun.open(spark, folder).plain(True, 4, "exploded_full")


def exploded_model_reg_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken movie, user and single-genre effects on expanded rows, penalty tuned."""
    return ModelRun.open(spark, folder).tuned(True, 3, "exploded_reg_item_user_genre")


def exploded_model_reg_full(spark: SparkSession, folder: str) -> DataFrame:
    """Shrunken movie, user, single-genre and age effects on expanded rows, penalty tuned."""
    return ModelRun.open(spark, folder).tuned(True, 4, "exploded_reg_full")


def exploded_model_final(spark: SparkSession, folder: str) -> DataFrame:
    """The expanded full model refitted on all working rows and scored on validation."""
    score, _, _ = ModelRun.open(spark, folder).final(exploded=True)
    return score


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Eight test-set models and the final validation model from one run.

    One depth-4 fit over the whole grid serves all eight test rows: the
    depth-d models are prefixes of it, and lam = 0 is in the grid.
    """
    run = ModelRun.open(spark, folder)
    curve = reduce(DataFrame.unionByName, run.curves(False).values())
    names = F.create_map(*[x for d, n in PLAIN_NAMES.items() for x in (F.lit(d), F.lit(n))])
    plain = curve.where(F.col("lam") == 0.0).select(
        F.element_at(names, F.col("depth")).alias("model"),
        "lam", "rmse", "n_scored", "n_unscored",
    )
    best = effects.best_penalty(curve, partition=["depth"]).select(
        F.concat(F.lit("reg_"), F.element_at(names, F.col("depth"))).alias("model"),
        "lam", "rmse", "n_scored", "n_unscored",
    )
    final, _, _ = run.final(exploded=False)
    board = (
        plain.withColumn("eval_set", F.lit("test"))
        .unionByName(best.withColumn("eval_set", F.lit("test")))
        .unionByName(final.withColumn("eval_set", F.lit("validation")))
        .select("model", "eval_set", "lam", "rmse", "n_scored", "n_unscored")
    )
    return run.ws.store(board, "leaderboard")


def exploded_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The genre-expanded workflow's own leaderboard, kept apart from the per-rating one.

    Plain and tuned models of depth 3 and 4 scored on the expanded test rows,
    and the expanded final model on the expanded validation rows.  Every row
    counts expanded rows (one per rating and single genre), so its RMSE and
    counts are not comparable with the per-rating leaderboard's.
    """
    run = ModelRun.open(spark, folder)
    run.curves(True, (4, 3))
    rows = [
        run.plain(True, 3, "exploded_item_user_genre"),
        run.plain(True, 4, "exploded_full"),
        run.tuned(True, 3, "exploded_reg_item_user_genre"),
        run.tuned(True, 4, "exploded_reg_full"),
    ]
    board = rows[0]
    for r in rows[1:]:
        board = board.unionByName(r)
    final, _, _ = run.final(exploded=True)
    board = board.withColumn("eval_set", F.lit("test")).unionByName(
        final.withColumn("eval_set", F.lit("validation")))
    return run.ws.store(
        board.select("model", "eval_set", "lam", "rmse", "n_scored", "n_unscored"),
        "exploded_leaderboard",
    )


def select_model(spark: SparkSession, folder: str, target: float = TARGET_RMSE) -> DataFrame:
    """The best test-set model and whether the final validation RMSE beats the target."""
    board = model_leaderboard(spark, folder)
    return select_from_leaderboard(board, target)


def select_from_leaderboard(board: DataFrame, target: float = TARGET_RMSE) -> DataFrame:
    """best_model, best_rmse, final_rmse and passes from a leaderboard table."""
    is_test = (F.col("eval_set") == "test") & F.col("rmse").isNotNull()
    best = board.agg(
        F.min_by(F.struct("model", "rmse"), F.when(is_test, F.struct("rmse", "model"))).alias("b"),
        F.max(F.when(F.col("eval_set") == "validation", F.col("rmse"))).alias("final_rmse"),
    )
    return best.select(
        F.col("b.model").alias("best_model"),
        F.col("b.rmse").alias("best_rmse"),
        "final_rmse",
        F.when(F.col("final_rmse").isNotNull(), F.col("final_rmse") < F.lit(target)).alias("passes"),
    )


# ---- fits on all featured ratings and the time-based holdout -----------------

def _effect_table(model: effects.EffectsModel) -> DataFrame:
    return model.effect_rows(0).select("key_name", "level", "effect", F.col("n").cast("bigint"))


# Penalties fitted on all featured ratings: none, and the chosen one.
WHOLE_TABLE_LAMS = [0.0, CHOSEN_LAMBDA]


def _whole_table_fit(ws: Workspace) -> effects.EffectsModel:
    """The four effects on all featured ratings, unpenalized and shrunk, in one fit."""
    return ws.memo("whole_table_fit",
                   lambda: effects.fit_effects(ws.featured, COMBO_KEYS, WHOLE_TABLE_LAMS))


def whole_table_model(ws: Workspace) -> effects.EffectsModel:
    """The four shrunken effects on all featured ratings."""
    return _whole_table_fit(ws).at(WHOLE_TABLE_LAMS.index(CHOSEN_LAMBDA))


def fit_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-residual effects of movie, user, genres and age on all featured ratings."""
    return _effect_table(_whole_table_fit(Workspace.open(spark, folder)).at(0))


def fit_effects_shrunk(spark: SparkSession, folder: str) -> DataFrame:
    """The same four effects shrunk toward zero with penalty 4.5."""
    return _effect_table(whole_table_model(Workspace.open(spark, folder)))


LAST_TRAIN_YEAR = 2007


def time_split(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Featured ratings up to the last training year, and the later ones."""
    f = ws.featured
    return f.where(F.col("rating_year") <= LAST_TRAIN_YEAR), f.where(F.col("rating_year") > LAST_TRAIN_YEAR)


def _time_split_fit(ws: Workspace) -> effects.EffectsModel:
    """The four effects fitted on ratings up to the last training year, for the whole grid."""
    return ws.memo("time_split_fit",
                   lambda: effects.fit_effects(time_split(ws)[0], COMBO_KEYS, effects.LAMBDA_GRID))


def time_split_model(ws: Workspace) -> effects.EffectsModel:
    """The four shrunken effects on ratings up to the last training year, fitted for the chosen penalty alone.

    Every further penalty would add a column to each user's effects and a sum to each rating.
    """
    return ws.memo("time_split_model",
                   lambda: effects.fit_effects(time_split(ws)[0], COMBO_KEYS, [CHOSEN_LAMBDA]))


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for ratings from 2008 on, from shrunken effects fitted on earlier ones."""
    ws = Workspace.open(spark, folder)
    _, test = time_split(ws)
    scored = effects.predict(time_split_model(ws), test.select("user_id", "movie_id", "rating", *COMBO_KEYS[2:]))
    return scored.select("user_id", "movie_id", "rating", "prediction")


def rmse_score(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the time-based predictions, with scored and unscored counts."""
    return effects.rmse_score(predict_ratings(spark, folder))


def lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Time-based holdout RMSE for every penalty and every depth from 1 to 4."""
    ws = Workspace.open(spark, folder)

    def sweep() -> DataFrame:
        _, test = time_split(ws)
        model = _time_split_fit(ws)
        out, left = effects.sweep_scores(model, test, 1), left_of_test(model, test)
        for d in (2, 3, 4):
            out = out.unionByName(effects.score_sums(model, left, d, fitted=2))
        return ws.store(out.select(F.col("depth").cast("int"), "lam", "rmse", "n_scored"),
                        "time_split_sweep")

    return ws.memo("time_split_sweep", sweep)


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Per depth, the penalty with the lowest time-based holdout RMSE."""
    curve = lambda_sweep(spark, folder)
    return effects.best_penalty(curve, partition=["depth"]).select("depth", "lam", "rmse")


def refit_after_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The four shrunken effects and mu refitted after the delivery is merged in."""
    ws = Workspace.open(spark, folder)
    featured = ws.store(build_features(ws.merged_ratings, ws.catalog), "merged_featured")
    model = effects.fit_effects(featured, COMBO_KEYS, [CHOSEN_LAMBDA])
    table = _effect_table(model)
    mu = spark.createDataFrame([("mu", "", model.mu, int(model.n_train))],
                               "key_name string, level string, effect double, n bigint")
    return ws.store(table.unionByName(mu), "refreshed_effects")


def publish_model(ws: Workspace, model: effects.EffectsModel, name: str) -> None:
    """Store a model fitted for one penalty, so that later jobs can score with it."""
    for key, table in zip(model.keys, model.tables):
        ws.store(table.select(key, "n", "b0"), f"{name}/{key}")
    facts = [(model.mu, int(model.n_train), float(model.lams[0]), model.keys)]
    ws.store(ws.spark.createDataFrame(facts, "mu double, n_train bigint, lam double, keys array<string>"), f"{name}/model")


def load_model(ws: Workspace, name: str) -> effects.EffectsModel:
    """The model that :func:`publish_model` stored last under this name."""
    facts = read_table(ws.spark, ws.path(f"{name}/model")).first()
    model = effects.EffectsModel(mu=facts["mu"], n_train=facts["n_train"], keys=[], lams=[facts["lam"]])
    for key in facts["keys"]:
        model.add_table(key, read_table(ws.spark, ws.path(f"{name}/{key}")))
    return model


def monthly_scores(scored: DataFrame, target: float = TARGET_RMSE) -> DataFrame:
    """Per UTC month of rated_ts: scored and unscored ratings, rmse, bias, and whether rmse is below the target."""
    day = F.date_from_unix_date(F.floor(F.col("rated_ts") / 86400).cast("int"))
    left = F.col("rating") - F.col("prediction")
    months = scored.groupBy(F.year(day).alias("rating_year"), F.month(day).alias("rating_month")).agg(
        F.count("prediction").alias("n_scored"), F.count_if(F.col("prediction").isNull()).alias("n_unscored"),
        F.sqrt(F.avg(left * left)).alias("rmse"), F.avg(left).alias("bias"))
    return months.withColumn("passes", F.col("rmse") < target)


def score_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, whether the published model still meets its target on the delivery's new ratings.

    The model is fitted on the stored ratings and published; scoring loads it
    and never touches the fit.  Ratings of pairs that were stored before are
    corrections, not new ratings.
    """
    ws = Workspace.open(spark, folder)
    ws.memo("published_model", lambda: publish_model(ws, whole_table_model(ws), "published_model"))
    new = ws.merged_ratings.join(ws.clean_ratings, PAIR, "left_anti")
    rows = build_features(new, ws.catalog)
    return ws.store(monthly_scores(effects.predict(load_model(ws, "published_model"), rows)), "delivery_scores")


def holdout_tuning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE against penalty for the four tuned models on the seeded holdout."""
    found = ModelRun.open(spark, folder).curves(False)
    curves = None
    for depth, name in PLAIN_NAMES.items():
        c = found[depth].select(F.lit(f"reg_{name}").alias("model"), "lam", "rmse", "n_scored")
        curves = c if curves is None else curves.unionByName(c)
    return curves


def predictor_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The seven possible predictors of a rating, ranked by how much each still lowers the test error."""
    run = ModelRun.open(spark, folder)
    titles = run.ws.catalog.select("movie_id", F.col("base_title").alias("title"))

    def ranked() -> DataFrame:
        train, test = (attach(rows, titles, "movie_id", "inner", stored=True) for rows in (run.train, run.test))
        return run.ws.store(rank_predictors(train, test, PREDICTORS, CHOSEN_LAMBDA), "predictor_selection")

    return run.ws.memo("predictor_selection", ranked)


# ---- split views -------------------------------------------------------------

def split_by_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 20% holdout of featured ratings stratified by rating quartile."""
    ws = Workspace.open(spark, folder)
    flagged = splits.stratified_holdout(ws.featured, "rating", PAIR, TEST_SHARE, TEST_SEED)
    return flagged.select("user_id", "movie_id", F.col("stratum").cast("int"), "held_out")


def holdout_return_cold(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ratings labeled 'validation' or 'working'; cold held-out rows go to work."""
    return ModelRun.open(spark, folder).validation_split.select("user_id", "movie_id", "split")


def cold_holdout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows returned to work, with which key was unseen."""
    flagged = ModelRun.open(spark, folder).validation_split
    return flagged.where(F.col("held_out") & (F.col("split") == "working")).select(
        "user_id", "movie_id",
        splits.cold_reason(PAIR, {"user_id": "user", "movie_id": "movie"}).alias("reason"),
    )


def holdout_drop_cold(spark: SparkSession, folder: str) -> DataFrame:
    """Featured working rows labeled 'train' or 'test'; cold test rows are discarded."""
    return ModelRun.open(spark, folder).inner_split.select("user_id", "movie_id", "split")
