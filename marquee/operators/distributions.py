"""Distribution statistics: box-and-whisker summaries, density histograms and kernel densities.

Every statistic here first reduces the fact rows to a small frequency table
(value, count) with a partial aggregation, then computes on that table.  A
rating has ten levels and a log count has at most as many levels as there
are distinct counts, so the work after the first aggregation is tiny and the
fact rows are scanned once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.quantiles import quantiles_from_counts

# Beyond 39 standard deviations the normal density is below the smallest
# positive double, so a kernel term that far away is exactly zero.
_KERNEL_REACH = 39.0


def boxplot_stats(counts: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Quartiles, whiskers, outlier count and mean per group from a (group, value, weight) table.

    Whiskers are the most extreme values within 1.5 IQR of the box; values
    beyond either fence are outliers.  ``position`` numbers the groups by
    ascending mean, ties by group name.
    """
    q = quantiles_from_counts(counts, value, weight, [0.25, 0.5, 0.75], keys=[group]).select(
        group, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    joined = counts.join(q, on=group)
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - F.lit(1.5) * iqr
    high_fence = F.col("q3") + F.lit(1.5) * iqr
    v, w = F.col(value), F.col(weight)
    stats = joined.groupBy(group, "q1", "median", "q3").agg(
        F.sum(w).alias("n"),
        F.min(F.when(v >= low_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= high_fence, v)).alias("whisker_high"),
        F.sum(F.when((v < low_fence) | (v > high_fence), w).otherwise(F.lit(0))).alias("n_outliers"),
        (F.sum(v * w) / F.sum(w)).alias("mean_rating"),
    )
    pos = Window.orderBy(F.asc("mean_rating"), F.asc(group))
    return stats.withColumn("position", F.row_number().over(pos)).select(
        group, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("bigint"), "mean_rating", "position",
    )


def log_count_levels(counts: DataFrame, count_col: str = "n") -> DataFrame:
    """(v, freq): distinct base-10 logs of per-key counts and how many keys have each."""
    return counts.groupBy(F.log10(F.col(count_col).cast("double")).alias("v")).agg(
        F.count(F.lit(1)).alias("freq")
    )


def density_histogram(levels: DataFrame, bins: int = 30) -> DataFrame:
    """Density histogram of a (v, freq) table with ``bins`` - 1 widths across the range.

    Width w = (hi - lo) / (bins - 1); edges at (j + 1/2) w for integer j; bin
    j covers (edge_j, edge_(j+1)]; the lowest output bin also takes its lower
    edge.  Every bin from the one holding lo to the one holding hi is output,
    empty ones included, numbered from 0.  density = count / (N w).
    """
    spark = levels.sparkSession
    lo, hi, n = levels.agg(F.min("v"), F.max("v"), F.sum("freq")).first()
    schema = "bin int, x_low double, x_high double, count bigint, density double"
    if n is None or n == 0:
        return spark.createDataFrame([], schema)
    if hi == lo:
        return spark.createDataFrame([(0, float(lo), float(lo), int(n), None)], schema)
    w = (hi - lo) / (bins - 1)
    j = F.ceil(F.col("v") / F.lit(w) - F.lit(1.5)).cast("int")
    j_lo = int(math.ceil(lo / w - 1.5))
    j_hi = int(math.ceil(hi / w - 1.5))
    # A value on the lower edge of the lowest bin belongs to that bin.
    j = F.greatest(j, F.lit(j_lo))
    per_bin = levels.groupBy((j - F.lit(j_lo)).alias("bin")).agg(F.sum("freq").alias("count"))
    all_bins = spark.range(0, j_hi - j_lo + 1).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(per_bin, on="bin", how="left").fillna(0, subset=["count"])
    edge = (F.col("bin") + F.lit(j_lo)).cast("double")
    return out.select(
        "bin",
        ((edge + F.lit(0.5)) * F.lit(w)).alias("x_low"),
        ((edge + F.lit(1.5)) * F.lit(w)).alias("x_high"),
        F.col("count").cast("bigint"),
        (F.col("count") / F.lit(float(n) * w)).alias("density"),
    ).orderBy("bin")


def silverman_bandwidth(levels: DataFrame) -> float:
    """0.9 * min(sd, IQR / 1.34) * N^(-1/5), falling back to sd, |lo| and then 1 when 0."""
    mom = levels.agg(
        F.sum("freq").alias("n"),
        (F.sum(F.col("v") * F.col("freq")) / F.sum("freq")).alias("mean"),
        F.min("v").alias("lo"),
    ).first()
    n, mean, lo = int(mom["n"]), float(mom["mean"]), float(mom["lo"])
    var = levels.agg(
        F.sum(F.pow(F.col("v") - F.lit(mean), 2) * F.col("freq")).alias("ss")
    ).first()["ss"]
    sd = math.sqrt(var / (n - 1)) if n > 1 else float("nan")
    q = quantiles_from_counts(levels, "v", "freq", [0.25, 0.75]).first()
    iqr = float(q["q1"]) - float(q["q0"])
    candidates = [x for x in (sd, iqr / 1.34) if not math.isnan(x)]
    s = min(candidates) if candidates else 0.0
    if not s > 0:
        s = sd if (not math.isnan(sd) and sd > 0) else (abs(lo) if lo != 0 else 1.0)
    return 0.9 * s * n ** (-0.2)


def kernel_density(levels: DataFrame, points: int = 512) -> DataFrame:
    """Gaussian kernel density of a (v, freq) table at ``points`` evenly spaced x values.

    Each level contributes only to grid points within 39 bandwidths, beyond
    which the kernel is exactly zero in double precision, so the generated
    (level, grid point) pairs are bounded by ``points`` per level and usually
    far fewer; the sum per grid point is a partial aggregation.
    """
    spark = levels.sparkSession
    lo, hi, n = levels.agg(F.min("v"), F.max("v"), F.sum("freq")).first()
    schema = "point int, x double, density double"
    if n is None or n == 0:
        return spark.createDataFrame([], schema)
    h = silverman_bandwidth(levels)
    step = (hi - lo) / (points - 1) if hi > lo else 0.0
    grid = spark.range(0, points).select(
        F.col("id").cast("int").alias("point"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(step)).alias("x"),
    )
    if step > 0:
        reach = _KERNEL_REACH * h
        first = F.greatest(F.lit(0), F.ceil((F.col("v") - F.lit(reach) - F.lit(lo)) / F.lit(step)).cast("int"))
        last = F.least(F.lit(points - 1), F.floor((F.col("v") + F.lit(reach) - F.lit(lo)) / F.lit(step)).cast("int"))
        pairs = levels.where(first <= last).select(
            "v", "freq", F.explode(F.sequence(first, last)).alias("point")
        )
    else:
        pairs = levels.select("v", "freq", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.lit(lo) + F.col("point").cast("double") * F.lit(step)
    z = (x - F.col("v")) / F.lit(h)
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    sums = pairs.groupBy("point").agg(F.sum(phi * F.col("freq")).alias("_s"))
    return (
        grid.join(sums, on="point", how="left")
        .select("point", "x", (F.coalesce(F.col("_s"), F.lit(0.0)) / F.lit(float(n) * h)).alias("density"))
        .orderBy("point")
    )
