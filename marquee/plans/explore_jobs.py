"""Loading, cleaning, profiling and exploration jobs over a folder of raw tables.

Each job takes a Spark session and the folder holding ``movie_ratings``,
``movie_lines`` and ``rating_lines`` and returns a DataFrame; stored side
tables (cleaned ratings, quarantined rows, featured ratings) go to the
workspace's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import KNOWN_GENRES
from marquee.operators import explore, profile
from marquee.operators.features import FEATURE_COLUMNS, GENRE_LONG_COLUMNS
from marquee.plans.workspace import Workspace
from marquee.session import attach
from marquee.sources.ratings import RATING_COLUMNS


# ---- loading and cleaning -------------------------------------------------

def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalog rows, one per accepted line; rejected lines are quarantined."""
    return Workspace.open(spark, folder).parsed_movies.select("line_no", "movie_id", "title", "genres")


def current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One current entry per movie with the release year split off the title."""
    return Workspace.open(spark, folder).catalog


def clean_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rating events reduced to the latest rating per user and movie."""
    return Workspace.open(spark, folder).clean_ratings.select(*RATING_COLUMNS)


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the raw rating delivery; malformed lines are quarantined."""
    return Workspace.open(spark, folder).delivery.select("line_no", *RATING_COLUMNS)


def merge_rating_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ratings with the parsed delivery upserted: latest event per pair."""
    return Workspace.open(spark, folder).merged_ratings.select(*RATING_COLUMNS)


def rating_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each data problem in the raw rating events."""
    ws = Workspace.open(spark, folder)
    return profile.rating_quality_report(ws.raw("movie_ratings"), ws.clean_ratings, ws.catalog)


def featured_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ratings joined to the catalog with release year, rating year and age."""
    return Workspace.open(spark, folder).stored_featured.select(*FEATURE_COLUMNS)


def genre_long_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Featured ratings expanded to one row per single genre."""
    return Workspace.open(spark, folder).genre_long.select(*GENRE_LONG_COLUMNS)


# ---- profiling -------------------------------------------------------------

def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the featured ratings table."""
    return profile.table_shape(Workspace.open(spark, folder).featured.select(*FEATURE_COLUMNS))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count, min, quartiles, mean and max of each raw rating column."""
    raw = Workspace.open(spark, folder).raw("movie_ratings")
    return profile.column_summary(raw, RATING_COLUMNS)


def joined_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of every column of the cleaned ratings joined to their titles and genres."""
    ws = Workspace.open(spark, folder)
    catalog = ws.catalog.select("movie_id", "title", "genres")
    joined = attach(ws.clean_ratings.select(*RATING_COLUMNS), catalog, "movie_id", "left", stored=True)
    return profile.full_summary(joined, numbers=RATING_COLUMNS, texts=["title", "genres"])


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells of the raw rating events per column and in total."""
    raw = Workspace.open(spark, folder).raw("movie_ratings").select(*RATING_COLUMNS)
    return profile.missing_cells(raw)


_DISTINCT = {"n_users": "user_id", "n_movies": "movie_id", "n_titles": "title"}


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users, movies and titles among featured ratings."""
    return profile.distinct_counts(Workspace.open(spark, folder).featured, _DISTINCT, exact=True)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, movies and titles."""
    return profile.distinct_counts(Workspace.open(spark, folder).featured, _DISTINCT, exact=False)


def distinct_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct single genres among featured ratings.

    The genre strings are reduced to their distinct values before the
    expansion, so the explode runs over combinations, not ratings.
    """
    combos = Workspace.open(spark, folder).featured.select("genres").distinct()
    singles = combos.select(F.explode(F.split("genres", r"\|")).alias("genre"))
    return singles.agg(F.count_distinct("genre").alias("n_genres"))


def ratings_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Featured ratings per movie."""
    return explore.count_by(Workspace.open(spark, folder).featured, "movie_id")


def ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Featured ratings per user."""
    return explore.count_by(Workspace.open(spark, folder).featured, "user_id")


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles and quartiles of ratings per movie and per user."""
    ws = Workspace.open(spark, folder)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    parts = []
    for subject, key in (("movie", "movie_id"), ("user", "user_id")):
        counts = explore.count_by(ws.featured, key)
        q = counts.agg(F.percentile_approx("n", probs, 10_000).alias("q"))
        parts.append(
            q.select(F.lit(subject).alias("subject"),
                     F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                           F.col("q").alias("value"))))
        )
    out = parts[0].unionByName(parts[1])
    return out.select("subject", F.col("p").cast("double"), F.col("value").cast("bigint"))


# ---- exploration -----------------------------------------------------------

def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean rating of the featured ratings."""
    return Workspace.open(spark, folder).featured.agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu")
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and share of each rating value, most frequent first."""
    return explore.value_distribution(Workspace.open(spark, folder).featured, "rating")


def _genre_counts(ws: Workspace) -> DataFrame:
    # Count per genre combination first, then expand the small table: the
    # explode multiplies combinations, not ratings.
    combos = explore.count_by(ws.featured, "genres", name="_c")
    singles = combos.select(F.explode(F.split("genres", r"\|")).alias("genre"), "_c")
    return singles.groupBy("genre").agg(F.sum("_c").alias("n"))


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per single genre (a rating counts once for each of its genres)."""
    return _genre_counts(Workspace.open(spark, folder))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated single genres, ties kept."""
    return explore.top_with_ties(_genre_counts(Workspace.open(spark, folder)), 10)


def genre_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each rating within each single genre, most frequent first."""
    ws = Workspace.open(spark, folder)
    combos = explore.count_by(ws.featured, "genres", "rating", name="_c")
    singles = combos.select(F.explode(F.split("genres", r"\|")).alias("genre"), "rating", "_c")
    return singles.groupBy("genre", "rating").agg(F.sum("_c").alias("n")).orderBy(F.desc("n"))


def genre_order_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Single genres ordered by mean rating, lowest first, with distinct positions."""
    ws = Workspace.open(spark, folder)
    return explore.order_by_mean(ws.genre_long, "genre").select("genre", "n", "mean_rating", "position")


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-rated movies of each single genre, ties kept."""
    ws = Workspace.open(spark, folder)
    per_movie = explore.count_by(ws.featured, "movie_id", "genres", name="n")
    singles = per_movie.select(F.explode(F.split("genres", r"\|")).alias("genre"), "movie_id", "n")
    return explore.top_with_ties(singles, 3, partition=["genre"]).select("genre", "movie_id", "n", "rank")


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated movies with their titles, ties kept."""
    counts = explore.count_by(Workspace.open(spark, folder).featured, "movie_id", "title")
    return explore.top_with_ties(counts, 10).select("movie_id", "title", "n", "rank")


def genre_trend(spark: SparkSession, folder: str, rating_above: float = 4.0,
                min_count: int = 1000) -> DataFrame:
    """Per (genre, rating year), ratings above 4 where there are more than 1000 of them."""
    ws = Workspace.open(spark, folder)
    return explore.count_above(ws.genre_long, "rating", rating_above, ["genre", "rating_year"], min_count)


def rating_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each (rating, rating year), most frequent first."""
    counts = explore.count_by(Workspace.open(spark, folder).featured, "rating", "rating_year")
    return counts.orderBy(F.desc("n"))


def top_rating_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent rating value of each rating year, ties kept."""
    counts = explore.count_by(Workspace.open(spark, folder).featured, "rating", "rating_year")
    return explore.most_frequent_per(counts, "rating_year").select("rating_year", "rating", "n")


def mean_by_rating_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per calendar year of rating."""
    return explore.mean_by(Workspace.open(spark, folder).featured, "rating_year")


def mean_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per release year."""
    return explore.mean_by(Workspace.open(spark, folder).featured, "release_year")


def mean_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per movie age, highest mean first."""
    means = explore.mean_by(Workspace.open(spark, folder).featured, "age_years")
    return means.orderBy(F.desc("mean_rating"), F.asc("age_years"))


def mean_error_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating with two-standard-error bars per release year and per rating year."""
    return explore.mean_error_bars(Workspace.open(spark, folder).featured, ["release_year", "rating_year"])


def attach_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each featured rating with its release year's count, mean and standard error."""
    ws = Workspace.open(spark, folder)
    rows = ws.featured.select("user_id", "movie_id", "release_year", "rating")
    return explore.attach_group_stats(rows, "release_year").select(
        "user_id", "movie_id", "release_year", "rating", "group_n", "group_mean", "group_se"
    )


def attach_global_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each single-genre rating row with the whole table's count, mean and standard error."""
    rows = Workspace.open(spark, folder).genre_long.select("user_id", "movie_id", "genre", "rating")
    return explore.attach_global_stats(rows).select(
        "user_id", "movie_id", "genre", "rating", "all_n", "all_mean", "all_se"
    )


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten featured ratings with the smallest (user_id, movie_id)."""
    ws = Workspace.open(spark, folder)
    return explore.first_rows(ws.featured.select(*FEATURE_COLUMNS), ["user_id", "movie_id"], 10)


def genre_boxplot_stats(spark: SparkSession, folder: str,
                        genres: tuple[str, ...] = KNOWN_GENRES) -> DataFrame:
    """Box-and-whisker statistics of ratings for each listed genre, ordered by mean."""
    from marquee.operators.distributions import boxplot_stats

    ws = Workspace.open(spark, folder)
    combos = explore.count_by(ws.featured, "genres", "rating", name="_c")
    counts = (
        combos.select(F.explode(F.split("genres", r"\|")).alias("genre"), "rating", "_c")
        .where(F.col("genre").isin(list(genres)))
        .groupBy("genre", "rating").agg(F.sum("_c").alias("n"))
    )
    return boxplot_stats(counts, "genre", "rating", "n")


# ---- data quality and activity ---------------------------------------------

# The raw tables whose rejected rows are kept in a quarantine.
QUARANTINED_TABLES = ["movie_lines", "movie_ratings", "rating_lines", "height_survey"]


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per raw table and reason, one row per (table, reason).

    Each stored quarantine is reduced to one row per reason by a partial
    aggregation before the union, so a handful of rows per task is shuffled
    however large the quarantines grow.  Raw tables absent from the folder
    are left out.
    """
    ws = Workspace.open(spark, folder)
    parts = [
        ws.rejected(name).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("source_table"), "reason", "n")
        for name in QUARANTINED_TABLES if ws.has_raw(name)
    ]
    if not parts:
        return spark.createDataFrame([], "source_table string, reason string, n bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _activity_by_year(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Featured ratings per ``key`` and rating year, with the year's share of all ratings of that key.

    The ratings are first counted per key and year with a partial aggregation;
    the total is then a window over those few rows per key, so a very active
    key costs one row per year, not one per rating.
    """
    counts = explore.count_by(Workspace.open(spark, folder).featured, key, "rating_year")
    total = F.sum("n").over(Window.partitionBy(key))
    return counts.select(key, "rating_year", "n", (F.col("n") / total).alias("share"))


def user_activity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Featured ratings per user and rating year, with the year's share of the user's ratings."""
    return _activity_by_year(spark, folder, "user_id")


def movie_activity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Featured ratings per movie and rating year, with the year's share of the movie's ratings."""
    return _activity_by_year(spark, folder, "movie_id")
