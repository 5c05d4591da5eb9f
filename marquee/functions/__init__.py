"""Column expressions shared by the parsers, features and statistics.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and never calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from raw text lines and fields.
WHITESPACE = " \t\r\n"

# The 19 genre names of the catalog, in their canonical spelling.
KNOWN_GENRES = (
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "IMAX", "Musical", "Mystery", "Romance",
    "Sci-Fi", "Thriller", "War", "Western",
)

# Placeholder the catalog uses for a movie without genres.
NO_GENRES = "(no genres listed)"

# A whole decimal number: optional sign, then digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# A title ending in a four-digit year in parentheses, e.g. 'Heat (1995)'.
TITLE_YEAR = r"(?s)^(.*)\(([0-9]{4})\)\z"

SECONDS_PER_DAY = 86400


def strip(c: Column) -> Column:
    """Remove spaces, tabs, carriage returns and newlines at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def whole_number(c: Column) -> Column:
    """The text as a bigint when it is a whole decimal number that fits; else null."""
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def field(parts: Column, i: int) -> Column:
    """The i-th (0-based) element of a split result, or null when it is absent."""
    return F.get(parts, i)


def utc_year(epoch_seconds: Column) -> Column:
    """Calendar year in UTC of a count of seconds since 1970, whatever the session zone.

    Null for counts beyond the range of dates, such as microseconds taken for seconds.
    """
    day = (epoch_seconds - F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.year(F.date_from_unix_date(day.try_cast("int")))


def on_half_star_scale(rating: Column) -> Column:
    """True when the rating is one of 0.5, 1, 1.5, ..., 5; false for null and NaN too."""
    doubled = rating * F.lit(2.0)
    ok = (
        rating.isNotNull()
        & ~F.isnan(rating)
        & (rating >= 0.5)
        & (rating <= 5.0)
        & (doubled == F.floor(doubled))
    )
    return F.coalesce(ok, F.lit(False))


def missing(c: Column, is_double: bool) -> Column:
    """True for null and, for double columns, NaN."""
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def normalize_genres(raw: Column) -> Column:
    """Canonical genre list: trimmed, known names respelled, placeholder and repeats dropped, sorted.

    Returns the names joined with '|', or the placeholder when none remain.
    """
    canon = F.create_map(*[x for g in KNOWN_GENRES for x in (F.lit(g.lower()), F.lit(g))])
    names = F.transform(F.split(F.coalesce(raw, F.lit("")), r"\|"), lambda x: strip(x))
    names = F.filter(names, lambda x: (x != "") & (F.lower(x) != NO_GENRES))
    names = F.transform(names, lambda x: F.coalesce(F.element_at(canon, F.lower(x)), x))
    names = F.array_sort(F.array_distinct(names))
    return F.when(F.size(names) == 0, F.lit(NO_GENRES)).otherwise(F.array_join(names, "|"))


def split_title_year(title: Column) -> tuple[Column, Column]:
    """(base title, release year) from a title ending in '(YYYY)'; both null otherwise.

    The base title is everything before the last '(' of the ending, kept
    exactly, trailing space included.
    """
    has_year = F.coalesce(title.rlike(TITLE_YEAR), F.lit(False))
    base = F.when(has_year, F.regexp_extract(title, TITLE_YEAR, 1))
    year = F.when(has_year, F.regexp_extract(title, TITLE_YEAR, 2).cast("int"))
    return base, year


def standard_error(sd: Column, n: Column) -> Column:
    """Sample standard deviation over the square root of the count; null when n < 2."""
    return F.when(n > 1, sd / F.sqrt(n.cast("double")))
