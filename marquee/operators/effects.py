"""Sequential additive-effects rating models, fitted for a whole penalty grid at once.

For ordered keys k_1..k_d and a penalty lam >= 0:

    mu      = mean rating over training rows
    b_j(v)  = sum over rows with k_j = v of (rating - mu - b_1 - ... - b_(j-1)) / (n_v + lam)
    predict = mu + b_1 + ... + b_d      (null when any level is unseen; never clipped)

lam = 0 gives plain mean residuals.  Effects are fitted once, in key order,
and never revisited, so the effects of the first j keys do not depend on the
later ones: one depth-d fit also holds every shallower model.

The grid is carried as columns: each effect table has one effect column per
lam, so every key costs one partial hash aggregation for the whole grid
instead of one per lam.  The first key needs no such columns: its effects are
one sum divided by n_v + lam, and this pair alone is joined to the rows.
Trailing keys with few combinations of levels, such as genres and age, are
fitted and scored on sums per combination, so the rows are looked up once for
all of them.  Effect tables are checkpointed, which cuts the plan
(each effect depends on all earlier ones) and makes the fitted tables survive
executor loss.  Each table's size is checked once, when it is stored, against
a row limit and a byte budget; only tables within both are broadcast.  User
effects grow with the data and otherwise go through a shuffle join, where
adaptive execution splits a hot user's rows across tasks.  Lookups fold each
key's effects into one running prediction per penalty, so the rows stay one
column per penalty wide at any depth.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    MOVIE_BROADCAST_BYTES,
    broadcast_row_limit,
    cut_lineage,
    row_count_at_most,
)

# The penalty grid: 0 to 15 in steps of 0.5, 31 values.
LAMBDA_GRID = [i * 0.5 for i in range(31)]
# Combinations of levels up to which keys are fitted together on one table of sums.
MOST_COMBINATIONS = 100_000
# Tasks per core, and at least, that sum up far fewer groups than there are rows.
SUMMING_WAVES, LEAST_SUMMING_TASKS = 3, 32


def lambda_grid(start: float = 0.0, stop: float = 15.0, step: float = 0.5) -> list[float]:
    """Inclusive arithmetic grid start, start + step, ..., stop."""
    n = int(round((stop - start) / step))
    return [start + i * step for i in range(n + 1)]


@dataclass
class EffectsModel:
    """A fitted model: mu, the ordered keys, the penalty grid and one table per key.

    Table j has columns ``<key_j>``, ``n`` and ``b0 .. b<L-1>``, the effect of
    each level under each penalty of ``lams``.  ``broadcastable[j]`` records
    the size check made once when table j was stored: whether it is small
    enough to be broadcast to every task that looks it up.  ``first`` has the
    first key's sum ``_s`` and count ``_n``, from which its effects follow.
    """

    mu: float | None
    n_train: int
    keys: list[str]
    lams: list[float]
    tables: list[DataFrame] = field(default_factory=list)
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    broadcastable: list[bool] = field(default_factory=list)
    first: DataFrame | None = None

    def add_table(self, key: str, table: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> None:
        """Append the stored effect table of ``key`` and check its size once."""
        limit = broadcast_row_limit(table, self.max_broadcast_rows, max_bytes)
        self.tables.append(table)
        self.keys.append(key)
        self.broadcastable.append(limit > 0 and row_count_at_most(table, limit))

    def add_first(self, key: str, sums: DataFrame) -> None:
        """Start with the stored ``_n`` and ``_s``, the count and sum of each level of the first key."""
        self.add_table(key, sums, MOVIE_BROADCAST_BYTES)
        self.first = sums
        self.tables[0] = sums.select(key, F.col("_n").alias("n"), *[
            (F.col("_s") / (F.col("_n") + F.lit(float(lam)))).alias(f"b{i}") for i, lam in enumerate(self.lams)])

    def with_predictions(self, df: DataFrame, depth: int | None = None,
                         prefix: str = "_p", gather: list[str] | None = None) -> DataFrame:
        """``df`` plus ``<prefix><i>``: the depth-``depth`` prediction under penalty i.

        A prediction is mu plus the effect of each of the first ``depth`` keys
        and is null when any of those levels is unseen.  Each key's effects
        are folded into the running predictions right after its join, so the
        rows stay one column per penalty wide however deep the model is, and
        the plan stays within whole-stage code generation's field limit.

        Tables too large to broadcast come first: their join shuffles the rows
        while these don't carry a column per penalty yet.  If that scatters the
        rows, ``gather`` brings those of a level of these keys together again, so
        that sums per level need no shuffle with a column per penalty.
        """
        d = len(self.keys) if depth is None else depth
        n_lams = len(self.lams)
        out, running, kept = df, [F.lit(self.mu).cast("double")] * n_lams, list(df.columns)
        narrow = self.first is not None
        for j in sorted(range(d), key=lambda j: (self.broadcastable[j], j)):
            if j == 0 and narrow:
                t, effect = self.first.select(self.keys[0], "_n", "_s"), None
            else:
                t = self.tables[j].select(self.keys[j], *[F.col(f"b{i}").alias(f"_e{i}") for i in range(n_lams)])
                effect = [F.col(f"_e{i}") for i in range(n_lams)]
            # Past the size check, a shuffle join where adaptive execution splits skewed keys.
            out = out.join(F.broadcast(t) if self.broadcastable[j] else t, on=self.keys[j], how="left")
            if effect is None:
                # The rows carry this pair, not a column per penalty, to the next join.
                out = out.select(*kept, *(c for c in (f"{prefix}{i}" for i in range(n_lams)) if c in out.columns), "_n", "_s")
                if gather and not self.broadcastable[j]:
                    out = out.repartition(*gather)
                running = [p + F.col("_s") / (F.col("_n") + F.lit(float(lam))) for p, lam in zip(running, self.lams)]
                continue
            out = out.select(*kept, *[(running[i] + effect[i]).alias(f"{prefix}{i}") for i in range(n_lams)])
            running = [F.col(f"{prefix}{i}") for i in range(n_lams)]
        return out.select(*kept, *[p.alias(f"{prefix}{i}") for i, p in enumerate(running)])

    def at(self, lam_index: int) -> "EffectsModel":
        """The same fit restricted to one penalty of its grid."""
        return EffectsModel(
            mu=self.mu, n_train=self.n_train, keys=list(self.keys), lams=[self.lams[lam_index]],
            tables=[t.select(k, "n", F.col(f"b{lam_index}").alias("b0"))
                    for k, t in zip(self.keys, self.tables)],
            max_broadcast_rows=self.max_broadcast_rows,
            broadcastable=list(self.broadcastable), first=self.first,
        )

    def effect_rows(self, lam_index: int = 0) -> DataFrame:
        """All effects under one penalty as (key_name, level, effect, n) rows."""
        parts = [
            t.select(
                F.lit(k).alias("key_name"),
                F.col(k).cast("string").alias("level"),
                F.col(f"b{lam_index}").alias("effect"),
                F.col("n"),
            )
            for k, t in zip(self.keys, self.tables)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def fit_effects(train: DataFrame, keys: list[str], lams: list[float], rating: str = "rating",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> EffectsModel:
    """Fit mu and the sequential effects of ``keys`` for every penalty in ``lams``.

    ``train`` should be a stored table: it is scanned once per key.  Rows
    with a null rating are ignored.
    """
    model = start_fit(train, lams, rating, max_broadcast_rows)
    return extend_fit(model, train, keys, rating)


def _rated(train: DataFrame, cols: list[str], rating: str, weight: Column | None = None) -> DataFrame:
    extra = [] if weight is None else [weight.cast("bigint").alias("_w")]
    return train.select(*cols, rating, *extra).where(F.col(rating).isNotNull() & ~F.isnan(rating))


def start_fit(train: DataFrame, lams: list[float], rating: str = "rating",
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
              weight: Column | None = None) -> EffectsModel:
    """A model with mu and no effects yet: one aggregation over the rated rows.

    ``weight``, a whole-number column, makes each row count that many times,
    as if it were repeated; by default every row counts once.  Without rated
    rows mu is null, and so is every prediction.
    """
    rows = _rated(train, [], rating, weight)
    if weight is None:
        stats = rows.agg(F.avg(rating).alias("mu"), F.count(F.lit(1)).alias("n")).first()
    else:
        stats = rows.agg((F.sum(F.col(rating) * F.col("_w")) / F.sum("_w")).alias("mu"),
                         F.sum("_w").alias("n")).first()
    return EffectsModel(mu=stats["mu"], n_train=stats["n"] or 0, keys=[], lams=list(lams),
                        max_broadcast_rows=max_broadcast_rows)


def extend_fit(model: EffectsModel, train: DataFrame, keys: list[str],
               rating: str = "rating", weight: Column | None = None) -> EffectsModel:
    """Fit ``model`` up to ``keys``, adding the effects of the keys it does not have yet.

    ``keys`` must start with the model's keys; since effects are sequential,
    the ones already fitted are final and only the new ones cost a pass each.
    ``weight`` makes each row count that many times, as in :func:`start_fit`.
    """
    if list(keys[:len(model.keys)]) != model.keys:
        raise ValueError(f"model keys {model.keys} are not a prefix of {keys}")
    rows = _rated(train, list(keys), rating, weight)
    if not model.keys and keys:
        left, w = F.col(rating) - F.lit(model.mu).cast("double"), F.lit(1) if weight is None else F.col("_w")
        model.add_first(keys[0], cut_lineage(in_few_tasks(rows).groupBy(keys[0]).agg(
            F.sum(w).alias("_n"), F.sum(left * w).alias("_s"))))
    while len(model.keys) < len(keys):
        rest = keys[len(model.keys):]
        few = len(rest) > 1 and few_combinations(rows, rest)
        if not few:
            rest = rest[:1]
        fit_sums(model, cut_lineage(left_sums(model, rows, rest, rating, weight, few=few)), rest)
    return model


def few_combinations(rows: DataFrame, keys: list[str]) -> bool:
    """Whether sums for each combination of ``keys`` take little room; counted approximately."""
    return rows.agg(F.approx_count_distinct(F.struct(*keys))).first()[0] <= MOST_COMBINATIONS


def in_few_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` in a number of tasks that follows the cores, not the rows.

    Each task that sums rows sends one row per group.  If most groups occur in
    every task, as movies or a few combinations of levels do, these sums would
    otherwise grow with the number of tasks and outweigh the ratings themselves.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(LEAST_SUMMING_TASKS, SUMMING_WAVES * cores))


def left_sums(model: EffectsModel, rows: DataFrame, keys: list[str], rating: str = "rating",
              weight: Column | None = None, depth: int | None = None, squares: bool = False,
              few: bool = False) -> DataFrame:
    """What the first ``depth`` effects leave of the ratings, summed for each combination of ``keys``.

    Columns: the keys, ``n`` (rows), ``known`` (rows with a prediction), and a
    sum ``_s<i>`` and, if asked for, a sum of squares ``_q<i>`` per penalty.
    ``rows`` has the column ``_w`` if there is a ``weight``.  ``few`` says that
    there are far fewer combinations than rows.
    """
    d = len(model.keys) if depth is None else depth
    columns = dict.fromkeys([*model.keys[:d], *keys, rating, *([] if weight is None else ["_w"])])
    looked = model.with_predictions(rows.select(*columns), depth=d, gather=None if few else keys)
    w = F.lit(1) if weight is None else F.col("_w")
    left = [F.col(rating) - F.col(f"_p{i}") for i in range(len(model.lams))]
    aggs = [F.sum(w).alias("n"), F.sum(F.when(left[0].isNotNull(), w).otherwise(0)).alias("known")]
    aggs += [F.sum(x * w).alias(f"_s{i}") for i, x in enumerate(left)]
    if squares:
        aggs += [F.sum(x * x * w).alias(f"_q{i}") for i, x in enumerate(left)]
    return (in_few_tasks(looked) if few else looked).groupBy(*keys).agg(*aggs)


def _explained(model: EffectsModel, sums: DataFrame, key: str, squares: bool = False) -> DataFrame:
    """``sums`` once the effects of ``key`` are taken off as well; without its level nothing is known."""
    j = model.keys.index(key)
    t = model.tables[j].select(key, *[F.col(f"b{i}").alias(f"_e{i}") for i in range(len(model.lams))])
    joined = sums.join(F.broadcast(t) if model.broadcastable[j] else t, key, "left")
    known, out = F.col("known"), []
    for i in range(len(model.lams)):
        s, e = F.col(f"_s{i}"), F.col(f"_e{i}")
        out.append((s - known * e).alias(f"_s{i}"))
        if squares:
            out.append((F.col(f"_q{i}") - 2 * e * s + known * e * e).alias(f"_q{i}"))
    others = [c for c in sums.columns if c not in ("known",) and not c.startswith(("_s", "_q"))]
    return joined.select(*others, F.when(F.col("_e0").isNotNull(), known).otherwise(0).alias("known"), *out)


def fit_sums(model: EffectsModel, sums: DataFrame, keys: list[str]) -> EffectsModel:
    """Add the effects of ``keys`` from stored :func:`left_sums` for their combinations."""
    for i, key in enumerate(keys):
        totals = sums.groupBy(key).agg(F.sum("n").alias("n"), *[F.sum(f"_s{i}").alias(f"_s{i}") for i in range(len(model.lams))])
        model.add_table(key, cut_lineage(totals.select(key, "n", *[
            (F.col(f"_s{i}") / (F.col("n") + F.lit(float(lam)))).alias(f"b{i}") for i, lam in enumerate(model.lams)])))
        if i + 1 < len(keys):
            sums = _explained(model, sums, key)
    return model


def predict(model: EffectsModel, df: DataFrame, depth: int | None = None,
            lam_index: int = 0, name: str = "prediction") -> DataFrame:
    """``df`` plus the model's prediction under one penalty of its grid."""
    one = model.at(lam_index)
    looked = one.with_predictions(df, depth, prefix="_pred")
    return looked.withColumnRenamed("_pred0", name)


def rmse_score(scored: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse over rows with a prediction, and the counts of scored and unscored rows."""
    err = F.col(rating) - F.col(prediction)
    return scored.agg(
        F.sqrt(F.avg(F.when(F.col(prediction).isNotNull(), err * err))).alias("rmse"),
        F.count(F.col(prediction)).alias("n_scored"),
        F.count_if(F.col(prediction).isNull()).alias("n_unscored"),
    )


def sweep_scores(model: EffectsModel, test: DataFrame, depth: int, rating: str = "rating") -> DataFrame:
    """RMSE of the depth-``depth`` model under every penalty: (depth, lam, rmse, n_scored, n_unscored).

    One scan of ``test`` with one aggregation holding a squared-error sum per
    penalty; kept to one depth per aggregation so the generated code stays
    within whole-stage code generation's field limit.
    """
    looked = model.with_predictions(test.select(*model.keys[:depth], rating), depth=depth)
    scored0 = F.col("_p0")
    aggs = [
        F.count(scored0).alias("n_scored"),
        F.count_if(scored0.isNull()).alias("n_unscored"),
    ]
    for i in range(len(model.lams)):
        err = F.col(rating) - F.col(f"_p{i}")
        aggs.append(F.sqrt(F.avg(err * err)).alias(f"r{i}"))
    wide = looked.agg(*aggs)
    stack = ", ".join(f"{float(lam)!r}D, r{i}" for i, lam in enumerate(model.lams))
    return wide.selectExpr(
        f"{int(depth)} AS depth",
        f"stack({len(model.lams)}, {stack}) AS (lam, rmse)",
        "n_scored", "n_unscored",
    )


def score_sums(model: EffectsModel, sums: DataFrame, depth: int, fitted: int) -> DataFrame:
    """What :func:`sweep_scores` returns, from the :func:`left_sums` with squares that ``fitted`` effects leave of the test rows."""
    for key in model.keys[fitted:depth]:
        sums = _explained(model, sums, key, squares=True)
    total = sums.agg(F.coalesce(F.sum("known"), F.lit(0)).alias("n_scored"), F.coalesce(F.sum("n"), F.lit(0)).alias("_n"), *[
        F.sum(f"_q{i}").alias(f"_q{i}") for i in range(len(model.lams))])
    errors = F.array(*[F.struct(F.lit(float(lam)).alias("lam"), F.sqrt(F.greatest(F.col(f"_q{i}"), F.lit(0.0)) / F.nullif(
        F.col("n_scored"), F.lit(0))).alias("rmse")) for i, lam in enumerate(model.lams)])
    return total.select(F.lit(int(depth)).alias("depth"), F.explode(errors).alias("e"), "n_scored", "_n").select(
        "depth", "e.lam", F.when(F.col("n_scored") > 0, F.col("e.rmse")).alias("rmse"), "n_scored",
        (F.col("_n") - F.col("n_scored")).alias("n_unscored"))


def best_penalty(curve: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Per partition, the penalty with the lowest rmse; ties go to the smaller penalty.

    Penalties without an rmse are skipped; a partition that has no other gets nulls.
    """
    keys = partition or []
    known = F.col("rmse").isNotNull() & ~F.isnan("rmse")
    best = F.min_by(F.struct(*[c for c in curve.columns if c not in keys]), F.when(known, F.struct("rmse", "lam")))
    return curve.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*")
