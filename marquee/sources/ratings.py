"""Rating events: validation, reduction to current ratings, raw deliveries and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import functions as mf

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_ts"]

# Largest accepted epoch value in seconds; larger values are taken to be milliseconds.
MAX_EPOCH_SECONDS = 9_999_999_999

# (rated_ts, rating) order packed into one whole number: rated_ts * 16 + rating * 2.
# The half-star code is 1..10, below 16, so one ``max`` picks the latest event, then the
# highest rating.  A decimal holds 16 times any bigint, also times sent in nanoseconds.
_STAR_CODES = 16


def _pack(ts: Column, rating: Column) -> Column:
    return ts.cast("decimal(19,0)") * F.lit(_STAR_CODES) + (rating * F.lit(2.0)).cast("bigint")


def _unpack(packed: Column) -> tuple[Column, Column]:
    code = F.pmod(packed, F.lit(_STAR_CODES))
    return ((packed - code) / F.lit(_STAR_CODES)).cast("bigint"), code.cast("double") / F.lit(2.0)


def invalid_reason(rating: Column, rated_ts: Column) -> Column:
    """Why a rating event is unusable, or null when it is valid."""
    return (
        F.when(rated_ts.isNull(), F.lit("null rated_ts"))
        .when(rating.isNull(), F.lit("null rating"))
        .when(F.isnan(rating), F.lit("NaN rating"))
        .when(~mf.on_half_star_scale(rating), F.lit("rating off the half-star scale"))
    )


def latest_per_pair(events: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): greatest rated_ts, then highest rating.

    Ratings must already be on the half-star scale.  The choice is a single
    ``max`` over a packed number.  The events are shuffled by user alone, so a
    stored result holds each user's ratings together: they take less room, and
    later sums per user are nearly complete before any shuffle.
    """
    best = events.select(*RATING_COLUMNS).repartition("user_id").groupBy("user_id", "movie_id").agg(
        F.max(_pack(F.col("rated_ts"), F.col("rating"))).alias("_best")
    )
    ts, rating = _unpack(F.col("_best"))
    return best.select("user_id", "movie_id", rating.alias("rating"), ts.alias("rated_ts")).sortWithinPartitions("user_id", "movie_id")


def clean_movie_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate raw rating events and keep one current rating per user and movie.

    Returns (clean, rejected).  Rows with a null time, a null or NaN rating or
    a rating off the half-star scale go to ``rejected`` with a reason.  Of the
    rest, each (user_id, movie_id) keeps its latest event (highest rating on
    equal times), so exact repeats collapse.  Ratings of movies missing from
    the catalog are kept; the feature join decides about them.
    """
    tagged = raw.select(*RATING_COLUMNS).withColumn(
        "reason", invalid_reason(F.col("rating"), F.col("rated_ts"))
    )
    clean = latest_per_pair(tagged.where(F.col("reason").isNull()))
    rejected = tagged.where(F.col("reason").isNotNull())
    return clean, rejected


_RATING_TEXT = r"^[0-9]+(\.[0-9]*)?\z|^\.[0-9]+\z"


def tag_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse a raw delivery of ``user_id::movie_id::rating::rated_ts`` lines, tagging each.

    Returns every non-blank line with its typed fields and a ``reason`` that is
    null for an accepted line.  Lines are stripped and blank lines skipped.
    A line needs exactly four '::' fields, each trimmed: whole-number ids that
    fit a bigint, a plain decimal rating on the half-star scale ('4' and '4.0'
    alike), and a time in whole seconds from 0 to 9,999,999,999 (millisecond
    values fail).  Each accepted line gives one row, repeats included; every
    other non-blank line is rejected with its reason.  Only row-wise
    expressions are used, so the same plan parses a batch or a stream.
    """
    text = mf.strip(F.col("line"))
    parts = F.col("_parts")
    staged = (
        lines.select("line_no", "line", text.alias("_text"))
        .where(F.col("_text") != "")
        .withColumn("_parts", F.transform(F.split(F.col("_text"), "::"), lambda x: mf.strip(x)))
        .withColumn("_n", F.size(parts))
        .withColumn("user_id", mf.whole_number(mf.field(parts, 0)))
        .withColumn("movie_id", mf.whole_number(mf.field(parts, 1)))
        .withColumn(
            "rating",
            F.when(mf.field(parts, 2).rlike(_RATING_TEXT), mf.field(parts, 2).try_cast("double")),
        )
        .withColumn("rated_ts", mf.whole_number(mf.field(parts, 3)))
    )
    reason = (
        F.when(F.col("_n") != 4, F.lit("not four '::' fields"))
        .when(F.col("user_id").isNull(), F.lit("user_id is not a whole number"))
        .when(F.col("movie_id").isNull(), F.lit("movie_id is not a whole number"))
        .when(F.col("rating").isNull(), F.lit("rating is not a plain decimal number"))
        .when(~mf.on_half_star_scale(F.col("rating")), F.lit("rating off the half-star scale"))
        .when(
            (F.col("rated_ts") < 0) | (F.col("rated_ts") > MAX_EPOCH_SECONDS) | F.col("rated_ts").isNull(),
            F.lit("rated_ts is not whole seconds in range"),
        )
    )
    return staged.select("line_no", "line", *RATING_COLUMNS, reason.alias("reason"))


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse a raw rating delivery into (accepted, rejected); see :func:`tag_rating_lines`.

    Each accepted line gives one row, repeats included; each rejected
    non-blank line keeps its line number, text and reason.
    """
    staged = tag_rating_lines(lines)
    accepted = staged.where(F.col("reason").isNull()).select("line_no", *RATING_COLUMNS)
    rejected = staged.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return accepted, rejected


def merge_rating_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a parsed delivery into current ratings: each pair keeps its latest event.

    Both inputs are pooled and reduced exactly as :func:`latest_per_pair`
    does, so a re-delivered event changes nothing, a later correction
    replaces the old rating, an older late row is ignored, and applying the
    same delivery twice gives the same table.
    """
    pooled = current.select(*RATING_COLUMNS).unionByName(delivery.select(*RATING_COLUMNS))
    return latest_per_pair(pooled)
