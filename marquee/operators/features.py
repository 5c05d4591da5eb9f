"""Rating features: catalog join, calendar years, movie age and genre expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import functions as mf
from marquee.session import DEFAULT_BROADCAST_ROWS, MOVIE_BROADCAST_BYTES, attach

FEATURE_COLUMNS = [
    "user_id", "movie_id", "rating", "rated_ts", "title", "genres",
    "release_year", "rating_year", "age_years",
]

GENRE_LONG_COLUMNS = [
    "user_id", "movie_id", "genre", "rating", "release_year", "rating_year", "age_years",
]


def with_time_features(ratings: DataFrame, catalog: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                       catalog_stored: bool = True) -> DataFrame:
    """Ratings joined to the catalog with release year, UTC rating year and age; unfiltered.

    ``catalog`` is :func:`marquee.sources.catalog.current_catalog` output,
    stored unless ``catalog_stored`` is false: it is broadcast when its checked row count allows,
    otherwise joined by shuffle (adaptive execution splits the hot movies).
    Ratings of movies absent from the catalog are dropped by the inner join.
    """
    cat = catalog.select(
        "movie_id", F.col("base_title").alias("title"), "genres", "release_year"
    )
    joined = attach(ratings, cat, on="movie_id", how="inner",
                    max_broadcast_rows=max_broadcast_rows, stored=catalog_stored,
                    max_broadcast_bytes=MOVIE_BROADCAST_BYTES)
    return joined.withColumn("rating_year", mf.utc_year(F.col("rated_ts"))).withColumn(
        "age_years", F.col("rating_year") - F.col("release_year")
    )


def featured_ratings(ratings: DataFrame, catalog: DataFrame,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                     catalog_stored: bool = True) -> DataFrame:
    """Featured ratings: catalog match, release year, rating year and a non-negative age.

    Rows whose movie has no catalog entry or no release year, or that were
    rated in a calendar year before the release year, are dropped; age 0 is
    kept.  No shuffle beyond the catalog join.
    """
    return (
        with_time_features(ratings, catalog, max_broadcast_rows, catalog_stored)
        .where(F.col("age_years") >= 0)
        .select(*FEATURE_COLUMNS)
    )


def genre_long(featured: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (rating, single genre): a rating with k genres appears k times.

    The placeholder '(no genres listed)' is kept as its own genre, so no
    rating is lost.  A narrow generator; it never shuffles.
    """
    cols = columns or [c for c in GENRE_LONG_COLUMNS if c != "genre"]
    out = featured.select(*cols, F.explode(F.split(F.col("genres"), r"\|")).alias("genre"))
    order = GENRE_LONG_COLUMNS if columns is None else [*cols, "genre"]
    return out.select(*[c for c in order if c in out.columns])
