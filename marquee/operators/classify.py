"""One-feature cutoff classification: predictions, accuracy, cutoff sweeps and a random baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.splits import row_hash


def cutoff_prediction(feature: Column, cutoff: float, above: str, below: str) -> Column:
    """``above`` when the feature is strictly above the cutoff, ``below`` otherwise, null if missing."""
    return F.when(feature > F.lit(float(cutoff)), F.lit(above)).when(
        feature <= F.lit(float(cutoff)), F.lit(below)
    )


def accuracy(prediction: Column, label: Column) -> Column:
    """Share of rows where prediction equals label; null if any prediction or label is missing."""
    hit = (prediction == label).cast("double")
    return F.when(F.count(hit) == F.count(F.lit(1)), F.avg(hit))


def threshold_accuracy(df: DataFrame, feature: str, label: str, cutoff: float | None,
                       above: str, below: str) -> DataFrame:
    """One row: cutoff, n rows and accuracy of the cutoff rule; without a cutoff the accuracy is null."""
    pred = F.lit(None).cast("string") if cutoff is None else cutoff_prediction(F.col(feature), cutoff, above, below)
    return df.agg(
        F.lit(cutoff).cast("double").alias("cutoff"),
        F.count(F.lit(1)).alias("n"),
        accuracy(pred, F.col(label)).alias("accuracy"),
    )


def cutoff_sweep(df: DataFrame, feature: str, label: str, cutoffs: list[float],
                 above: str, below: str) -> DataFrame:
    """Accuracy of the cutoff rule for every cutoff, from one scan with one aggregate per cutoff."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cutoffs):
        pred = cutoff_prediction(F.col(feature), c, above, below)
        aggs.append(accuracy(pred, F.col(label)).alias(f"a{i}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"{float(c)!r}D, a{i}" for i, c in enumerate(cutoffs))
    return wide.selectExpr(f"stack({len(cutoffs)}, {stack}) AS (cutoff, accuracy)", "n").select(
        "cutoff", "n", "accuracy"
    )


def best_cutoff(sweep: DataFrame) -> DataFrame:
    """The largest accuracy and the smallest cutoff reaching it."""
    return (
        sweep.where(F.col("accuracy").isNotNull())
        .agg(F.min_by(F.struct("cutoff", "accuracy"),
                      F.struct((-F.col("accuracy")).alias("k"), F.col("cutoff"))).alias("b"))
        .select("b.cutoff", "b.accuracy")
    )


def random_guess(classes: list[str], seed: int, keys: list[str]) -> Column:
    """A uniformly random class per row, repeatable for a seed and unrelated to the split hash."""
    h = row_hash(seed, keys, salt="guess")
    idx = F.pmod(h, F.lit(len(classes))) + F.lit(1)
    return F.element_at(F.array(*[F.lit(c) for c in classes]), idx.cast("int"))


def label_levels(df: DataFrame, label: str) -> DataFrame:
    """Distinct labels numbered 1, 2, ... in code-point order."""
    from pyspark.sql import Window

    levels = df.select(label).where(F.col(label).isNotNull()).distinct()
    return levels.withColumn("level", F.row_number().over(Window.orderBy(label)).cast("int"))
