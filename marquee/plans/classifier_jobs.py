"""The height cutoff classifier: load, split by class, baselines, tune on train, score on test."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import classify, splits
from marquee.plans.workspace import Workspace

POSITIVE, NEGATIVE = "Male", "Female"
CLASSES = [NEGATIVE, POSITIVE]
SPLIT_SEED, SPLIT_SHARE = 2007, 0.5
GUESS_SEED = 2007
FIXED_CUTOFF = 62.0
CUTOFFS = [float(c) for c in range(61, 71)]


class ClassifierRun:
    """One run of the cutoff-classifier job over a data folder."""

    def __init__(self, ws: Workspace):
        self.spark = ws.spark
        self.ws = ws

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ClassifierRun":
        """The session's run for ``folder``, shared by the classifier jobs."""
        ws = Workspace.open(spark, folder)
        return ws.memo("classifier_run", lambda: cls(ws))

    @property
    def labeled(self) -> DataFrame:
        return self.ws.survey

    @cached_property
    def split(self) -> DataFrame:
        flagged = splits.class_holdout(self.labeled, "label", ["subject_id"], SPLIT_SHARE, SPLIT_SEED)
        return self.ws.store(flagged, "height_split")

    @property
    def train(self) -> DataFrame:
        return self.split.where(~F.col("held_out"))

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("held_out"))

    def baseline(self) -> DataFrame:
        guess = classify.random_guess(CLASSES, GUESS_SEED, ["subject_id"])
        return self.test.select("subject_id", "label", guess.alias("guess")).withColumn(
            "hit", F.col("guess") == F.col("label")
        )

    @cached_property
    def sweep(self) -> DataFrame:
        curve = classify.cutoff_sweep(self.train, "height", "label", CUTOFFS, POSITIVE, NEGATIVE)
        return self.ws.store(curve, "cutoff_sweep")

    def best(self) -> DataFrame:
        return classify.best_cutoff(self.sweep)

    def holdout(self) -> DataFrame:
        cutoff = self.best().first()["cutoff"]
        return classify.threshold_accuracy(self.test, "height", "label", cutoff, POSITIVE, NEGATIVE)


def load_height_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows with a validated class label and a plausible height in inches."""
    return Workspace.open(spark, folder).survey


def class_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and sample standard deviation of height per class."""
    return Workspace.open(spark, folder).survey.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("height").alias("mean_height"),
        F.stddev_samp("height").alias("sd_height"),
    )


def label_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted class labels with their level numbers."""
    return classify.label_levels(Workspace.open(spark, folder).survey, "label")


def split_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded half-and-half split of the labeled heights, stratified by class."""
    return ClassifierRun.open(spark, folder).split.select("subject_id", "label", "held_out")


def random_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform random guess per held-out subject and whether it is right."""
    return ClassifierRun.open(spark, folder).baseline()


def threshold_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy over the whole labeled table of calling everyone above 62 inches male."""
    survey = Workspace.open(spark, folder).survey
    return classify.threshold_accuracy(survey, "height", "label", FIXED_CUTOFF, POSITIVE, NEGATIVE)


def cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Training accuracy for each cutoff from 61 to 70 inches."""
    return ClassifierRun.open(spark, folder).sweep


def best_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The cutoff with the highest training accuracy, the smallest on ties."""
    return ClassifierRun.open(spark, folder).best()


def cutoff_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test-set accuracy at the cutoff tuned on train."""
    return ClassifierRun.open(spark, folder).holdout()


def cutoff_classifier_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole classifier job in one row: baseline, fixed cutoff, tuned cutoff, test accuracy."""
    run = ClassifierRun.open(spark, folder)
    baseline = run.baseline().agg(F.avg(F.col("hit").cast("double"))).first()[0]
    fixed = classify.threshold_accuracy(run.labeled, "height", "label", FIXED_CUTOFF, POSITIVE, NEGATIVE)
    best = run.best().first()
    test = run.holdout().first()
    # Each part is a one-row result; the job's row is assembled from their values.
    row = spark.createDataFrame(
        [(baseline, fixed.first()["accuracy"], best["cutoff"] if best else None,
          best["accuracy"] if best else None, test["accuracy"] if test else None)],
        "baseline_accuracy double, fixed_accuracy double, best_cutoff double, "
        "train_accuracy double, test_accuracy double",
    )
    return run.ws.store(row, "cutoff_classifier_result")
