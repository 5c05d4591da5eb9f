"""Exact order statistics and linearly interpolated quantiles at any table size.

``percentile`` keeps every value of a group in one task's memory, which does
not survive a column with billions of distinct values.  The selection here
finds the k-th smallest value of a whole-number column by radix refinement:
each pass counts rows per 16-bit digit of ``value - min`` among rows whose
higher digits are already fixed, which is a scan plus a partial aggregate
(at most 65,536 groups per target), never a sort or a shuffle of the rows.
A 32-bit value span needs two passes.

For columns with few distinct values (a rating scale) the frequency form
:func:`quantiles_from_counts` is cheaper: it aggregates to (value, count)
first and interpolates over that small table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DIGIT_BITS = 16


def interpolation_ranks(m: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """For each p: (k, k + 1 clipped, f) with k + f = (m - 1) p, 0-based ranks."""
    out = []
    for p in probs:
        pos = (m - 1) * p
        k = int(math.floor(pos))
        f = pos - k
        out.append((k, min(k + 1, m - 1), f))
    return out


def kth_smallest_whole(df: DataFrame, column: str, ranks: list[int]) -> dict[int, int]:
    """Exact values at the given 0-based ranks of the non-null values of a bigint column."""
    c = F.col(column)
    present = df.select(c.cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    lo, hi, m = present.agg(F.min("_v"), F.max("_v"), F.count(F.lit(1))).first()
    if not m:
        return {}
    span = int(hi) - int(lo)
    digits = max(1, math.ceil(max(span, 1).bit_length() / _DIGIT_BITS))
    off = (F.col("_v") - F.lit(int(lo))).alias("_off")
    rows = present.select(off)
    # target rank -> (fixed prefix, remaining rank within that prefix)
    state = {r: (0, r) for r in set(ranks)}
    for d in range(digits):
        shift_prefix = _DIGIT_BITS * (digits - d)
        shift_digit = _DIGIT_BITS * (digits - 1 - d)
        prefixes = sorted({p for p, _ in state.values()})
        prefix_col = F.shiftrightunsigned(F.col("_off"), shift_prefix) if shift_prefix < 64 else F.lit(0)
        digit_col = F.shiftrightunsigned(F.col("_off"), shift_digit).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1))
        counts = (
            rows.where(prefix_col.isin(prefixes))
            .groupBy(prefix_col.alias("prefix"), digit_col.alias("digit"))
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
        w = Window.partitionBy("prefix").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("before", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
        spark = df.sparkSession
        targets = spark.createDataFrame(
            [(int(r), int(p), int(rem)) for r, (p, rem) in state.items()],
            "rank long, prefix long, rem long",
        )
        picked = (
            counts.join(F.broadcast(targets), on="prefix")
            .where((F.col("before") <= F.col("rem")) & (F.col("rem") < F.col("before") + F.col("cnt")))
            .select("rank", "prefix", "digit", (F.col("rem") - F.col("before")).alias("rem"))
            .collect()
        )
        state = {
            int(row["rank"]): ((int(row["prefix"]) << _DIGIT_BITS) | int(row["digit"]), int(row["rem"]))
            for row in picked
        }
    return {r: int(lo) + p for r, (p, _) in state.items()}


def quantiles_whole(df: DataFrame, column: str, probs: list[float]) -> tuple[int, list[float | None]]:
    """(count of non-null values, linearly interpolated quantiles) of a whole-number column."""
    m = df.where(F.col(column).isNotNull()).count()
    if m == 0:
        return 0, [None] * len(probs)
    plan = interpolation_ranks(m, probs)
    values = kth_smallest_whole(df, column, [r for k, k1, _ in plan for r in (k, k1)])
    return m, [values[k] + f * (values[k1] - values[k]) for k, k1, f in plan]


def quantiles_from_counts(counts: DataFrame, value: str, weight: str, probs: list[float],
                          keys: list[str] | None = None, total: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles from a (keys, value, weight) frequency table.

    Position (n - 1) p in the sorted expansion, n the total weight; one output
    column ``q<i>`` per probability, and the total weight as ``total`` when
    that name is given.  Suited to values with few distinct levels; the
    frequency table is what one task holds per key.
    """
    arr = F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]), F.col(weight))
    extra = [F.sum(F.col(weight)).alias(total)] if total else []
    agg = counts.groupBy(*(keys or [])).agg(arr.alias("_q"), *extra)
    return agg.select(*(keys or []), *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))],
                      *([total] if total else []))


def interpolate(sorted_values: list[float], p: float) -> float:
    """Type-7 quantile of an already sorted list (used for small in-task arrays)."""
    m = len(sorted_values)
    pos = (m - 1) * p
    k = int(math.floor(pos))
    f = pos - k
    k1 = min(k + 1, m - 1)
    return sorted_values[k] + f * (sorted_values[k1] - sorted_values[k])


def column_quantile_expr(c: Column, probs: list[float]) -> Column:
    """Exact in-task quantiles of a column; only for groups known to be small."""
    return F.percentile(c, F.array(*[F.lit(float(p)) for p in probs]))
