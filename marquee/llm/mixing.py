"""Mixing sources to target weights by Poisson replication.

A source that should make up the share w of a mix of B bytes, and has b bytes,
repeats each of its documents w * B / b times on average.  Each document draws
its own number of copies from the Poisson distribution with that mean by
inverting it at a hash of its key, so the draw needs no state and a rerun gives
the same mix.  The copies are then put in a global random order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import mix
from marquee.session import attach

# A mean above this is drawn as a sum of equal parts, since exp(-mean) must not vanish.
LARGEST_MEAN = 256.0


def poisson_counts(dice: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """A Poisson number for each 64-bit hash, by inversion of the distribution with the given mean."""
    parts = np.maximum(1, np.ceil(mean / LARGEST_MEAN)).astype(np.int64)
    each, total = mean / parts, np.zeros(len(mean), dtype=np.int64)
    for part in range(int(parts.max(initial=0))):
        rows = np.flatnonzero(parts > part)
        u = (mix(dice[rows] + np.uint64(part)) >> np.uint64(11)).astype(np.float64) / 2.0**53
        k, p = 0, np.exp(-each[rows])
        below = p.copy()
        while len(rows):
            more = (u >= below) & (p > 0)
            rows, u, p, below = rows[more], u[more], p[more], below[more]
            k += 1
            total[rows] += 1
            p = p * each[rows] / k
            below = below + p
            # Past the mean, terms too small to move the sum end the search.
            p[(k > each[rows]) & (p < 1e-17)] = 0
    return total


def _copies(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for dice, mean in columns:
        yield pd.Series(poisson_counts(dice.to_numpy(np.int64).view(np.uint64), mean.to_numpy(np.float64)))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, power: float, size: float) -> DataFrame:
    """(source_key, mean): how often each source repeats its documents."""
    sources = docs.groupBy("source_key").agg(F.sum("bytes").cast("double").alias("bytes"))
    if weights is None:
        share = F.pow("bytes", F.lit(power))
    else:
        pairs = [F.when(F.col("source_key") == F.lit(f"={name}"), F.lit(float(w))) for name, w in weights.items()]
        share = F.coalesce(*pairs, F.lit(0.0))
    sources = sources.withColumn("share", share)
    total = sources.agg(F.sum("bytes"), F.sum("share")).first()
    if not total[0] or not total[1]:
        return sources.select("source_key", F.lit(0.0).alias("mean"))
    return sources.select("source_key", (F.col("share") / F.lit(total[1]) * F.lit(total[0] * size) / F.col("bytes")).alias("mean"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, size: float = 1.0,
                key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 11) -> DataFrame:
    """The rows of ``docs``, each as often as drawn, in a global random order.

    ``weights`` gives each source's share of the mix; sources that it doesn't
    name are left out.  Without it a source's share goes with its bytes to
    ``power``: 1 keeps the shares, 0 makes them equal.  ``size`` is the size of
    the mix over that of the input, on average.  A null source is a source of
    its own; a null text counts as one byte.  Rows with equal keys and texts draw
    the same number.  All columns are returned as they came, whatever their
    names; an empty table gives no rows.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(seed), F.col(key), F.xxhash64(F.col(text))).alias("dice"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null")).alias("source_key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes"))
    rates = repetition_rates(rows, weights, power, size)
    drawn = attach(rows.drop("bytes"), rates, "source_key", "inner")
    copies = F.pandas_udf(_copies, "long")
    drawn = drawn.withColumn("copies", copies("dice", "mean")).where("copies > 0")
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    return drawn.select("row", "dice", copy).orderBy(F.xxhash64(F.lit(seed + 1), "dice", "copy"), "dice", "copy").select("row.*")
