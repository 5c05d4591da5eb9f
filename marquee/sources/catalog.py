"""The movie catalog: raw ``movie_id::title (year)::genre|genre`` lines to typed movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import functions as mf

CATALOG_COLUMNS = ["line_no", "movie_id", "title", "genres"]


def parse_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse catalog lines into (movies, rejected).

    Each line is stripped; blank lines and '#' comments are skipped.  The line
    is split at '::' into at most three fields (later '::' stay in the third),
    each trimmed.  A line is a movie when its first field is a whole number
    that fits a bigint; every other non-blank, non-comment line (the header,
    non-numeric ids) is rejected with its line number and text.  The title is
    the second field ('' if absent); genres are normalized by
    :func:`marquee.functions.normalize_genres`.  Repeated lines give one row
    each; see :func:`current_catalog` for one row per movie.
    """
    text = mf.strip(F.col("line"))
    staged = (
        lines.select("line_no", "line", text.alias("_text"))
        .where((F.col("_text") != "") & ~F.col("_text").startswith("#"))
        .withColumn("_parts", F.split(F.col("_text"), "::", 3))
        .withColumn("_id", mf.whole_number(mf.strip(mf.field(F.col("_parts"), 0))))
    )
    movies = staged.where(F.col("_id").isNotNull()).select(
        "line_no",
        F.col("_id").alias("movie_id"),
        F.coalesce(mf.strip(mf.field(F.col("_parts"), 1)), F.lit("")).alias("title"),
        mf.normalize_genres(mf.field(F.col("_parts"), 2)).alias("genres"),
    )
    rejected = staged.where(F.col("_id").isNull()).select(
        "line_no", "line", F.lit("movie id is not a whole number").alias("reason")
    )
    return movies, rejected


def current_catalog(movies: DataFrame) -> DataFrame:
    """One current entry per movie: the line with the highest line number wins.

    Adds ``base_title`` and ``release_year`` split off a title ending in
    '(YYYY)'; both are null for a title without that ending.  Titles are not
    unique across movies and nothing is merged by title.
    """
    latest = movies.groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres"), F.col("line_no")).alias("_row")
    )
    base, year = mf.split_title_year(F.col("_row.title"))
    return latest.select(
        "movie_id",
        F.col("_row.title").alias("title"),
        F.col("_row.genres").alias("genres"),
        base.alias("base_title"),
        year.alias("release_year"),
    )
