"""Exploration: counts, means, frequency tables, top-k with ties and per-row group statistics.

All grouping runs as Spark's partial-then-final hash aggregation, so a hot
key (one movie holding a tenth of the ratings) is pre-aggregated in every map
task and never lands whole on one task.  Rankings with ties use ``rank`` over
the small aggregated table, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import standard_error
from marquee.session import attach


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per distinct key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Count and mean of ``value`` per ``key``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_rating")
    )


def value_distribution(df: DataFrame, value: str = "rating") -> DataFrame:
    """Frequency and share of each value, most frequent first, then by value."""
    counts = count_by(df, value)
    # One scalar read back from the small count table, then a map-side division.
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (
        counts.select(value, "n", F.try_divide(F.col("n"), F.lit(total).cast("double")).alias("share"))
        .orderBy(F.desc("n"), F.asc(value))
    )


def top_with_ties(counts: DataFrame, k: int, weight: str = "n",
                  partition: list[str] | None = None) -> DataFrame:
    """Rows whose rank by descending ``weight`` is at most ``k``; ties at the cut are kept.

    rank = 1 + number of rows (in the same partition) with a larger weight.
    ``counts`` is an aggregated table; Spark pushes the rank limit below the
    window (``InferWindowGroupLimit``) so each partition keeps only its top rows.
    """
    w = Window.partitionBy(*(partition or [])).orderBy(F.desc(weight))
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def order_by_mean(df: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Count and mean per key with ``position`` 1, 2, ... by ascending mean, ties by key."""
    means = mean_by(df, key, value)
    w = Window.orderBy(F.asc("mean_rating"), F.asc(key))
    return means.withColumn("position", F.row_number().over(w))


def group_moments(df: DataFrame, key: str | None, value: str = "rating") -> DataFrame:
    """Count, mean and standard error (sample sd over root n; null when n is 1) per key."""
    keys = [key] if key else []
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        standard_error(F.stddev_samp(value), F.count(F.lit(1))).alias("se"),
    )


def attach_group_stats(df: DataFrame, key: str, value: str = "rating",
                       prefix: str = "group") -> DataFrame:
    """Put the key's count, mean and standard error on every row.

    Computed as an aggregate joined back on the key rather than an unordered
    window: the window would send every row of a busy year to one task, while
    the aggregate is combined map-side and the per-key table is tiny.
    """
    stats = group_moments(df, key, value).select(
        key,
        F.col("n").alias(f"{prefix}_n"),
        F.col("mean").alias(f"{prefix}_mean"),
        F.col("se").alias(f"{prefix}_se"),
    )
    return attach(df, stats, on=key, how="left")


def attach_global_stats(df: DataFrame, value: str = "rating", prefix: str = "all") -> DataFrame:
    """Put the whole table's count, mean and standard error on every row.

    The one-row aggregate is read back as three scalars and added as
    literals, a map-side projection; an unpartitioned window would instead
    gather the whole table into a single task.
    """
    stats = group_moments(df, None, value).first()
    return df.select(
        "*",
        F.lit(stats["n"]).cast("bigint").alias(f"{prefix}_n"),
        F.lit(stats["mean"]).cast("double").alias(f"{prefix}_mean"),
        F.lit(stats["se"]).cast("double").alias(f"{prefix}_se"),
    )


def mean_error_bars(df: DataFrame, keys: list[str], value: str = "rating",
                    width: float = 2.0) -> DataFrame:
    """Mean and mean +/- ``width`` standard errors per value of each key, stacked.

    Output columns: by (the key name), year (its value), n, mean_rating, se,
    lower, upper.  One grouping-sets aggregate scans the input once for all keys.
    """
    cube = df.cube(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean_rating"),
        standard_error(F.stddev_samp(value), F.count(F.lit(1))).alias("se"),
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
    )
    parts = []
    for k in keys:
        only_k = F.col(f"_g_{k}") == 0
        for other in keys:
            if other != k:
                only_k = only_k & (F.col(f"_g_{other}") == 1)
        parts.append(
            cube.where(only_k).select(
                F.lit(k).alias("by"), F.col(k).cast("int").alias("year"), "n", "mean_rating", "se"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumns({
        "lower": F.col("mean_rating") - F.lit(width) * F.col("se"),
        "upper": F.col("mean_rating") + F.lit(width) * F.col("se"),
    })


def count_above(df: DataFrame, value: str, threshold: float, keys: list[str],
                min_count: int) -> DataFrame:
    """Rows with ``value`` strictly above ``threshold``, counted per keys, groups over ``min_count``.

    Rows with a missing cell are dropped first.
    """
    return (
        df.dropna(how="any")
        .where(F.col(value) > F.lit(threshold))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(min_count))
    )


def first_rows(df: DataFrame, order: list[Column | str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in the given order; Spark plans this as a distributed top-k."""
    return df.orderBy(*order).limit(n)


def most_frequent_per(counts: DataFrame, partition: str, weight: str = "n") -> DataFrame:
    """Rows whose weight equals the largest weight of their partition; ties give several rows."""
    best = counts.groupBy(partition).agg(F.max(weight).alias("_best"))
    return attach(counts, best, on=partition, how="inner").where(
        F.col(weight) == F.col("_best")
    ).drop("_best")
