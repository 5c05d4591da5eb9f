"""Local quadratic (LOESS) trend smoothing of aggregated points, with its confidence band.

At a grid point g with n points and span s: q = floor(s n); D is the q-th
smallest |x_i - g|; tricube weights w_i = (1 - (|x_i - g| / D)^3)^3 for
|x_i - g| < D, else 0, times any prior weight; the fit is the value at g of
the weighted least-squares quadratic (Cleveland 1979).  It is null where
fewer than three distinct x have positive weight or q < 3.

Every grid point is a group of its own: the points are dealt to the grid
points, each group keeps its q nearest, sums their weighted moments and solves
the 3 x 3 system in column expressions.  So the groups spread over the cluster
and Spark sorts those that don't fit in memory on disk.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

FIT_SCHEMA = "point int, x double, fit double"
BAND_SCHEMA = "point int, x double, fit double, se double, lower double, upper double"


def _beta_cf(a: float, b: float, x: float) -> float:
    # Continued fraction of the incomplete beta function, modified Lentz method.
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _beta_cf(b, a, 1.0 - x) / b


def student_t_cdf(t: float, df: float) -> float:
    """P(T <= t) for Student's t with ``df`` (real, positive) degrees of freedom."""
    tail = 0.5 * regularized_beta(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t > 0 else tail


def student_t_quantile(p: float, df: float) -> float:
    """The p-quantile of Student's t, by bisection on the distribution function."""
    if p == 0.5:
        return 0.0
    if p < 0.5:
        return -student_t_quantile(1.0 - p, df)
    lo, hi = 0.0, 1.0
    while student_t_cdf(hi, df) < p:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _shares(points: DataFrame, positions: list[tuple[int, float]], q: int) -> DataFrame:
    """How much each point near a position adds to the fit there: position, row, y and share.

    The fit at a position is the sum of share * y.  Positions where the fit is
    undefined have no rows.
    """
    group = Window.partitionBy("position")
    places = F.map_from_arrays(F.lit([p for p, _ in positions]), F.lit([g for _, g in positions]))
    dealt = points.select("*", F.explode(places).alias("position", "g")).withColumn("distance", F.abs(F.col("x") - F.col("g")))
    nearest = dealt.withColumn("place", F.row_number().over(group.orderBy("distance"))).where(F.col("place") <= q)
    inside = nearest.withColumn("reach", F.max("distance").over(group)).where("distance < reach")

    # Distances are measured in units of the reach, which keeps the moments of similar size.
    v = (F.col("x") - F.col("g")) / F.nullif("reach", F.lit(0.0))
    tricube = F.pow(1 - F.pow(F.abs("v"), F.lit(3)), F.lit(3))
    weighted = inside.withColumn("v", v).withColumn("weight", tricube * F.col("w"))
    used = F.when(F.col("weight") > 0, F.col("x"))
    weighted = weighted.withColumns({"first": F.min(used).over(group), "last": F.max(used).over(group)})
    between = (F.col("weight") > 0) & (F.col("x") > F.col("first")) & (F.col("x") < F.col("last"))
    moments = {f"s{k}": F.sum(F.col("weight") * F.pow("v", F.lit(k))).over(group) for k in range(5)}
    solvable = weighted.withColumns(moments | {"three": F.max(between).over(group)}).where("three")

    # First row of the inverse of the moment matrix, by cofactors.
    s = [F.col(f"s{k}") for k in range(5)]
    a, b, c = s[2] * s[4] - s[3] * s[3], s[2] * s[3] - s[1] * s[4], s[1] * s[3] - s[2] * s[2]
    size = F.nullif(s[0] * a + s[1] * b + s[2] * c, F.lit(0.0))
    share = F.col("weight") * (a + b * F.col("v") + c * F.col("v") * F.col("v")) / size
    return solvable.select("position", "row", "y", share.alias("share")).where("share is not null")


def _spread(points: DataFrame, q: int, level: float) -> tuple[float, float] | None:
    """Standard deviation of the points around the fit, and Student's t for the band; None if undefined.

    Compares the fits at all points with each other, so the work grows with the
    cube of their number; what returns to the driver is two rows of sums.
    """
    positions = [(r["row"], r["x"]) for r in points.select("row", "x").collect()]
    own = F.when(F.col("position") == F.col("row"), 1.0).otherwise(0.0)
    left = cut_lineage(_shares(points, positions, q).select("position", "row", "y", (own - F.col("share")).alias("r")))
    sums = left.groupBy("position").agg(F.sum(F.col("r") * F.col("y")).alias("residual"), F.sum(F.col("r") * F.col("r")).alias("squares"))
    n, rss, delta1 = sums.agg(F.count("*"), F.sum(F.col("residual") * F.col("residual")), F.sum("squares")).first()
    if n < len(positions) or not delta1 > 0:
        return None
    other = left.select("position", F.col("row").alias("other"), F.col("r").alias("r2"))
    products = left.join(other, "position").where("row <= other").groupBy("row", "other").agg(F.sum(F.col("r") * F.col("r2")).alias("p"))
    twice = F.when(F.col("row") == F.col("other"), 1.0).otherwise(2.0)
    delta2 = products.agg(F.sum(twice * F.col("p") * F.col("p"))).first()[0]
    return math.sqrt(rss / delta1), student_t_quantile(0.5 + level / 2.0, delta1 * delta1 / delta2)


def _number(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def smooth(points: DataFrame, x: str, y: str, weight: str | None = None, span: float = 0.75,
           n_grid: int = 80, band: bool = False, level: float = 0.95) -> DataFrame:
    """LOESS fit (and optionally its pointwise confidence band) of aggregated points.

    ``points`` holds one row per x, such as the mean of a year; points without x
    or y are left out.  ``weight`` is an optional prior weight per point (for
    example its number of ratings) multiplied into the tricube weights; null
    counts as 0.  Nulls mark grid points where the fit is undefined.  Without
    points there are no rows.
    """
    prior = F.coalesce(F.col(weight).cast("double"), F.lit(0.0)) if weight else F.lit(1.0)
    prepared = cut_lineage(points.select(
        F.monotonically_increasing_id().alias("row"), F.col(x).cast("double").alias("x"),
        F.col(y).cast("double").alias("y"), prior.alias("w"),
    ).where("x is not null and y is not null"))
    spark = points.sparkSession
    n, lo, hi = prepared.agg(F.count("*"), F.min("x"), F.max("x")).first()
    if not n:
        return spark.createDataFrame([], BAND_SCHEMA if band else FIT_SCHEMA)
    q = math.floor(span * n)
    positions = [(j, lo + j * (hi - lo) / max(n_grid - 1, 1)) for j in range(n_grid)]
    grid = spark.createDataFrame(positions, "point int, x double")
    if q < 3:
        fits = grid.select("*", F.lit(None).cast("double").alias("fit"), F.lit(None).cast("double").alias("norm"))
    else:
        found = _shares(prepared, positions, q).groupBy(F.col("position").alias("point")).agg(
            F.sum(F.col("share") * F.col("y")).alias("fit"), F.sqrt(F.sum(F.col("share") * F.col("share"))).alias("norm"))
        fits = grid.join(found, "point", "left").withColumn("fit", _number(F.col("fit")))
    if not band:
        return fits.select("point", "x", "fit").orderBy("point")
    sigma, t = (_spread(prepared, q, level) if q >= 3 else None) or (None, None)
    se = _number(F.lit(sigma).cast("double") * F.col("norm"))
    margin = F.lit(t).cast("double") * F.col("se")
    return fits.withColumn("se", se).select(
        "point", "x", "fit", "se", (F.col("fit") - margin).alias("lower"), (F.col("fit") + margin).alias("upper")).orderBy("point")
