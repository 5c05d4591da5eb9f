"""Distribution and trend jobs: histograms, kernel densities, LOESS trends and their band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import distributions, explore, smoothing, splines
from marquee.plans.workspace import Workspace


def _log_levels(spark: SparkSession, folder: str, key: str) -> DataFrame:
    counts = explore.count_by(Workspace.open(spark, folder).featured, key)
    return distributions.log_count_levels(counts)


def movie_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin density histogram of log10(ratings per movie)."""
    return distributions.density_histogram(_log_levels(spark, folder, "movie_id"), 30)


def user_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin density histogram of log10(ratings per user)."""
    return distributions.density_histogram(_log_levels(spark, folder, "user_id"), 30)


def movie_count_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of log10(ratings per movie) at 512 points."""
    return distributions.kernel_density(_log_levels(spark, folder, "movie_id"), 512)


def user_count_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of log10(ratings per user) at 512 points."""
    return distributions.kernel_density(_log_levels(spark, folder, "user_id"), 512)


def _trend(spark: SparkSession, folder: str, key: str, weighted: bool = False,
           band: bool = False) -> DataFrame:
    means = explore.mean_by(Workspace.open(spark, folder).featured, key)
    return smoothing.smooth(means, key, "mean_rating", weight="n" if weighted else None, band=band)


def smooth_rating_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS of the mean rating per rating year at 80 points."""
    return _trend(spark, folder, "rating_year")


def smooth_release_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS of the mean rating per release year at 80 points."""
    return _trend(spark, folder, "release_year")


def smooth_age_trend(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS of the mean rating per movie age at 80 points."""
    return _trend(spark, folder, "age_years")


def smooth_trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """The release-year LOESS with its 95% pointwise confidence band."""
    return _trend(spark, folder, "release_year", band=True)


def smooth_trend_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """The release-year LOESS with each year weighted by its number of ratings."""
    return _trend(spark, folder, "release_year", weighted=True)


def spline_release_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Penalized spline through the mean rating per release year, fitted over all rating rows."""
    means = explore.mean_by(Workspace.open(spark, folder).featured, "release_year")
    return splines.spline_trend(means, "release_year", "mean_rating", "n")
