"""Exact, seeded, stratified holdouts that do not depend on partitioning.

Every row gets a 64-bit hash of (seed, row key).  Within a stratum of n_s
rows, the ceil(n_s * p) rows with the smallest (hash, key) are held out.  The
cut is found without sorting the table: a count per (stratum, top b bits of
the hash) locates the bucket that holds the cut, and only the rows of that one
bucket per stratum (about n_s / 2^b of them) are ranked to find the exact
threshold.  b grows with the table, from 8 to 20 bits (about 65,000 rows per
bucket, so that the counts are far fewer than the rows); the rows chosen do not depend on it,
since (bucket, hash) orders rows as the unsigned hash does.  The final flag is a map-side comparison against one threshold
per stratum, so the fact rows are never shuffled by the split itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.effects import in_few_tasks
from marquee.operators.quantiles import quantiles_from_counts
from marquee.session import attach

_MIN_BUCKET_BITS, _MAX_BUCKET_BITS = 8, 20
_ROWS_PER_BUCKET = 1 << 16
QUANTILE_BREAKS = [0.0, 0.25, 0.5, 0.75, 1.0]


def row_hash(seed: int, keys: list[str], salt: str = "split") -> Column:
    """A 64-bit hash of the seed and the row key, stable across runs and partitionings."""
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(k) for k in keys])


def bucket_bits(n_rows: int | None) -> int:
    """Hash-bucket bits for a table of ``n_rows``: about 65,000 rows per bucket, 2^8 to 2^20 buckets."""
    if not n_rows:
        return _MAX_BUCKET_BITS
    want = math.ceil(math.log2(max(n_rows / _ROWS_PER_BUCKET, 1.0)))
    return int(min(_MAX_BUCKET_BITS, max(_MIN_BUCKET_BITS, want)))


def quantile_strata(df: DataFrame, outcome: str, probs: list[float] | None = None
                    ) -> tuple[list[float], Column, int]:
    """Break points, a stratum expression and the number of rows with an outcome.

    Breaks are the distinct values among the given quantiles (linear
    interpolation).  Strata are the right-closed intervals between
    consecutive breaks, the first also holding the lowest value, numbered
    from 1; a single break gives a single stratum.  The quantiles come from a
    (value, count) table, which for a rating scale has a handful of rows.
    """
    counts = df.groupBy(outcome).agg(F.count(F.lit(1)).alias("_w")).where(F.col(outcome).isNotNull())
    row = quantiles_from_counts(counts, outcome, "_w", probs or QUANTILE_BREAKS, total="_n").first()
    n_rows = int(row["_n"] or 0)
    breaks = sorted({float(row[f"q{i}"]) for i in range(len(probs or QUANTILE_BREAKS))
                     if row[f"q{i}"] is not None})
    x = F.col(outcome)
    if len(breaks) <= 1:
        return breaks, F.lit(1), n_rows
    expr = F.when(x <= F.lit(breaks[1]), F.lit(1))
    for i in range(2, len(breaks)):
        expr = expr.when(x <= F.lit(breaks[i]), F.lit(i))
    return breaks, expr.otherwise(F.lit(len(breaks) - 1)), n_rows


def held_out_flags(df: DataFrame, stratum: Column, keys: list[str], p: float, seed: int,
                   salt: str = "split", n_rows: int | None = None) -> DataFrame:
    """``df`` with ``stratum`` and ``held_out``: exactly ceil(n_s * p) rows per stratum held out.

    ``keys`` must identify a row.  Ties in the hash are broken by the keys,
    so the selection is a strict total order and repeatable.  ``n_rows``, when
    the caller knows it, sizes the hash buckets; without it the finest
    bucketing is used.
    """
    h = row_hash(seed, keys, salt)
    staged = df.withColumn("stratum", stratum).withColumn("_h", h).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits(n_rows))
    )
    per_bucket = staged.groupBy("stratum", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy("stratum").orderBy("_bucket")
    per_bucket = (
        per_bucket.withColumn("_upto", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_n", F.sum("_cnt").over(Window.partitionBy("stratum")))
        .withColumn("_take", F.ceil(F.col("_n").cast("double") * F.lit(float(p))).cast("bigint"))
    )
    # The bucket in which the running count first reaches the number to take.
    cut = (
        per_bucket.where((F.col("_take") > 0) & (F.col("_upto") >= F.col("_take"))
                         & (F.col("_upto") - F.col("_cnt") < F.col("_take")))
        .select("stratum", "_bucket", (F.col("_take") - (F.col("_upto") - F.col("_cnt"))).alias("_rem"))
        .collect()
    )
    if not cut:
        return staged.withColumn("held_out", F.lit(False)).drop("_h", "_bucket")
    spark = df.sparkSession
    cut_df = spark.createDataFrame(
        [(int(r["stratum"]), int(r["_bucket"]), int(r["_rem"])) for r in cut],
        "stratum int, _bucket long, _rem long",
    )
    order = [F.col("_h"), *[F.col(k) for k in keys]]
    boundary = (
        staged.join(F.broadcast(cut_df), on=["stratum", "_bucket"])
        .withColumn("_rn", F.row_number().over(Window.partitionBy("stratum").orderBy(*order)))
        .where(F.col("_rn") == F.col("_rem"))
        .select("stratum", "_bucket", F.col("_h").alias("_th"),
                *[F.col(k).alias(f"_t_{k}") for k in keys])
    )
    thresholds = boundary.collect()
    th_df = spark.createDataFrame(thresholds, boundary.schema)
    flagged = staged.join(F.broadcast(th_df.withColumnRenamed("_bucket", "_cut_bucket")),
                          on="stratum", how="left")
    # Lexicographic (bucket, hash, keys) <= threshold; buckets order hashes as unsigned.
    at_or_below = F.lit(False)
    tie = F.lit(True)
    for a, b in [("_h", "_th"), *[(k, f"_t_{k}") for k in keys]]:
        at_or_below = at_or_below | (tie & (F.col(a) < F.col(b)))
        tie = tie & (F.col(a) == F.col(b))
    at_or_below = at_or_below | tie
    held = F.coalesce(
        (F.col("_bucket") < F.col("_cut_bucket"))
        | ((F.col("_bucket") == F.col("_cut_bucket")) & at_or_below),
        F.lit(False),
    )
    out = flagged.withColumn("held_out", held)
    return out.drop("_h", "_bucket", "_cut_bucket", "_th", *[f"_t_{k}" for k in keys])


def stratified_holdout(df: DataFrame, outcome: str, keys: list[str], p: float, seed: int) -> DataFrame:
    """Seeded holdout stratified by the outcome's quartiles; adds ``stratum`` and ``held_out``."""
    _, stratum, n_rows = quantile_strata(df, outcome)
    return held_out_flags(df, stratum, keys, p, seed, n_rows=n_rows)


def class_holdout(df: DataFrame, label: str, keys: list[str], p: float, seed: int) -> DataFrame:
    """Seeded holdout with one stratum per class; adds ``held_out``."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    levels = sorted(r[0] for r in counts)
    stratum = F.lit(0)
    for i, lv in enumerate(levels):
        stratum = F.when(F.col(label) == F.lit(lv), F.lit(i + 1)).otherwise(stratum)
    n_rows = sum(int(r["n"]) for r in counts)
    return held_out_flags(df, stratum, keys, p, seed, n_rows=n_rows).drop("stratum")


def _unseen(flagged: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that occur in held-out rows alone."""
    kept = in_few_tasks(flagged.select(key, "held_out")).groupBy(key).agg(F.bool_and("held_out").alias("_cold"))
    return kept.where(F.col("_cold") & F.col(key).isNotNull())


def mark_cold(flagged: DataFrame, known_keys: list[str]) -> DataFrame:
    """Adds ``_seen_<key>`` flags: whether each key value occurs in some non-held-out row.

    Only values that occur nowhere else are joined back, and they are few, so
    the rows stay where they are; a broadcast is used only where their checked
    count allows.
    """
    out = flagged
    for k in known_keys:
        out = attach(out, _unseen(flagged, k), on=k, how="left")
        out = out.withColumn(f"_seen_{k}", F.col(k).isNotNull() & F.col("_cold").isNull()).drop("_cold")
    return out


def holdout_return_cold(df: DataFrame, keys: list[str], outcome: str, p: float, seed: int,
                        known_keys: list[str]) -> DataFrame:
    """Validation split: held-out rows whose known keys all occur in the rest; others stay in work.

    Adds ``split`` ('validation' or 'working'), ``held_out`` and the
    ``_seen_<key>`` flags.  No row is lost: a held-out row with an unseen
    user or movie goes back to the working rows.
    """
    flagged = mark_cold(stratified_holdout(df, outcome, keys, p, seed), known_keys)
    warm = F.lit(True)
    for k in known_keys:
        warm = warm & F.col(f"_seen_{k}")
    return flagged.withColumn(
        "split", F.when(F.col("held_out") & warm, F.lit("validation")).otherwise(F.lit("working"))
    )


def holdout_drop_cold(df: DataFrame, keys: list[str], outcome: str, p: float, seed: int,
                      known_keys: list[str]) -> DataFrame:
    """Train/test split: held-out rows with an unseen known key are discarded.

    Returns the kept rows with ``split`` 'train' or 'test'.
    """
    flagged = mark_cold(stratified_holdout(df, outcome, keys, p, seed), known_keys)
    warm = F.lit(True)
    for k in known_keys:
        warm = warm & F.col(f"_seen_{k}")
    return (
        flagged.where(~F.col("held_out") | warm)
        .withColumn("split", F.when(F.col("held_out"), F.lit("test")).otherwise(F.lit("train")))
    )


def cold_reason(known_keys: list[str], names: dict[str, str]) -> Column:
    """Which keys of a held-out row are unseen: one key's name, or 'both'."""
    a, b = known_keys
    return (
        F.when(~F.col(f"_seen_{a}") & ~F.col(f"_seen_{b}"), F.lit("both"))
        .when(~F.col(f"_seen_{a}"), F.lit(names[a]))
        .when(~F.col(f"_seen_{b}"), F.lit(names[b]))
    )


def ceil_share(n: int, p: float) -> int:
    """ceil(n * p) computed in doubles, as the split does."""
    return int(math.ceil(float(n) * float(p)))
