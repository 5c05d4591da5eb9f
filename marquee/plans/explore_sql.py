"""DuckDB reference SQL for the loading, profiling and exploration jobs.

Each constant states one job's result in plain SQL over the raw tables
(``movie_ratings``, ``movie_lines``, ``rating_lines``) registered as views.
They are independent restatements of the same rules, used to test the Spark
jobs; the Spark jobs never run them.  The shared common table expressions
are composed by string concatenation, one WITH clause per query.
"""

from __future__ import annotations

# White space stripped from raw lines and fields: space, tab, CR, LF.
_WS = "' ' || chr(9) || chr(13) || chr(10)"

# Catalog lines split into at most three '::' fields and typed.
_CATALOG_CTES = f"""
cat_text AS (
  SELECT line_no, line, trim(line, {_WS}) AS t FROM movie_lines
),
cat_kept AS (
  SELECT * FROM cat_text WHERE t <> '' AND NOT starts_with(t, '#')
),
cat_split AS (
  SELECT line_no, line,
         CASE WHEN instr(t, '::') = 0 THEN t ELSE substr(t, 1, instr(t, '::') - 1) END AS f1,
         CASE WHEN instr(t, '::') = 0 THEN NULL ELSE substr(t, instr(t, '::') + 2) END AS rest
  FROM cat_kept
),
cat_fields AS (
  SELECT line_no, line, trim(f1, {_WS}) AS f1,
         trim(CASE WHEN rest IS NULL OR instr(rest, '::') = 0 THEN rest
                   ELSE substr(rest, 1, instr(rest, '::') - 1) END, {_WS}) AS f2,
         trim(CASE WHEN rest IS NULL OR instr(rest, '::') = 0 THEN NULL
                   ELSE substr(rest, instr(rest, '::') + 2) END, {_WS}) AS f3
  FROM cat_split
),
cat_typed AS (
  SELECT line_no, line, f2, f3,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS movie_id
  FROM cat_fields
),
known_genres(lname, canon) AS (
  VALUES ('action', 'Action'), ('adventure', 'Adventure'), ('animation', 'Animation'),
         ('children', 'Children'), ('comedy', 'Comedy'), ('crime', 'Crime'),
         ('documentary', 'Documentary'), ('drama', 'Drama'), ('fantasy', 'Fantasy'),
         ('film-noir', 'Film-Noir'), ('horror', 'Horror'), ('imax', 'IMAX'),
         ('musical', 'Musical'), ('mystery', 'Mystery'), ('romance', 'Romance'),
         ('sci-fi', 'Sci-Fi'), ('thriller', 'Thriller'), ('war', 'War'), ('western', 'Western')
),
cat_genre_names AS (
  SELECT line_no, trim(g, {_WS}) AS g
  FROM (SELECT line_no, unnest(string_split(f3, '|')) AS g FROM cat_typed
        WHERE movie_id IS NOT NULL AND f3 IS NOT NULL)
),
cat_genre_norm AS (
  SELECT n.line_no, coalesce(k.canon, n.g) AS g
  FROM cat_genre_names n LEFT JOIN known_genres k ON lower(n.g) = k.lname
  WHERE n.g <> '' AND lower(n.g) <> '(no genres listed)'
),
cat_genres AS (
  SELECT line_no, string_agg(DISTINCT g, '|' ORDER BY g) AS genres
  FROM cat_genre_norm GROUP BY line_no
),
parsed_movies AS (
  SELECT t.line_no, t.movie_id, coalesce(t.f2, '') AS title,
         coalesce(g.genres, '(no genres listed)') AS genres
  FROM cat_typed t LEFT JOIN cat_genres g ON t.line_no = g.line_no
  WHERE t.movie_id IS NOT NULL
),
catalog AS (
  SELECT movie_id, title, genres,
         CASE WHEN regexp_matches(title, '(?s)^(.*)\\(([0-9]{{4}})\\)$')
              THEN regexp_extract(title, '(?s)^(.*)\\(([0-9]{{4}})\\)$', 1) END AS base_title,
         CASE WHEN regexp_matches(title, '(?s)^(.*)\\(([0-9]{{4}})\\)$')
              THEN CAST(regexp_extract(title, '(?s)^(.*)\\(([0-9]{{4}})\\)$', 2) AS INTEGER) END
           AS release_year
  FROM parsed_movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)"""

# Valid rating events reduced to the latest (then highest) rating per pair.
_CLEAN_CTES = """
valid_ratings AS (
  SELECT user_id, movie_id, rating, rated_ts FROM movie_ratings
  WHERE rated_ts IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating * 2 = floor(rating * 2) AND rating >= 0.5 AND rating <= 5
),
clean AS (
  SELECT user_id, movie_id, rating, rated_ts FROM valid_ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY rated_ts DESC, rating DESC) = 1
)"""


def _featured_from(ratings: str, name: str) -> str:
    """A CTE ``name`` joining the ratings CTE ``ratings`` to the catalog with features."""
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT r.user_id, r.movie_id, r.rating, r.rated_ts, c.base_title AS title, c.genres,
           c.release_year,
           year(DATE '1970-01-01' + CAST(floor(r.rated_ts / 86400) AS INTEGER)) AS rating_year,
           year(DATE '1970-01-01' + CAST(floor(r.rated_ts / 86400) AS INTEGER)) - c.release_year
             AS age_years
    FROM {ratings} r JOIN catalog c ON r.movie_id = c.movie_id
    WHERE c.release_year IS NOT NULL)
  WHERE age_years >= 0
)"""


_FEATURED_CTES = _featured_from("clean", "featured")

_GENRE_LONG_CTES = """
genre_long AS (
  SELECT user_id, movie_id, unnest(string_split(genres, '|')) AS genre, rating,
         release_year, rating_year, age_years
  FROM featured
)"""

# The delivery lines split on '::' and typed; reason is null for accepted lines.
_DELIVERY_CTES = f"""
dl_text AS (
  SELECT line_no, line, trim(line, {_WS}) AS t FROM rating_lines
),
dl_parts AS (
  SELECT line_no, line, list_transform(string_split(t, '::'), lambda x: trim(x, {_WS})) AS p
  FROM dl_text WHERE t <> ''
),
dl_typed AS (
  SELECT line_no, line, len(p) AS nf,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(p[3], '[0-9]+(\\.[0-9]*)?|\\.[0-9]+')
              THEN TRY_CAST(p[3] AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS rated_ts
  FROM dl_parts
),
delivery_tagged AS (
  SELECT *, nf = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
            AND rating * 2 = floor(rating * 2) AND rating >= 0.5 AND rating <= 5
            AND rated_ts IS NOT NULL AND rated_ts >= 0 AND rated_ts <= 9999999999 AS ok
  FROM dl_typed
),
delivery AS (
  SELECT line_no, user_id, movie_id, rating, rated_ts FROM delivery_tagged WHERE ok
)"""

_MERGED_CTES = """
merged AS (
  SELECT user_id, movie_id, rating, rated_ts FROM (
    SELECT user_id, movie_id, rating, rated_ts FROM clean
    UNION ALL
    SELECT user_id, movie_id, rating, rated_ts FROM delivery)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY rated_ts DESC, rating DESC) = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH" + ",".join(ctes) + "\n"


_FEATURED = _with(_CATALOG_CTES, _CLEAN_CTES, _FEATURED_CTES)
_GENRE_LONG = _with(_CATALOG_CTES, _CLEAN_CTES, _FEATURED_CTES, _GENRE_LONG_CTES)

PARSE_MOVIE_LINES = _with(_CATALOG_CTES) + "SELECT line_no, movie_id, title, genres FROM parsed_movies"

CURRENT_CATALOG = _with(_CATALOG_CTES) + "SELECT movie_id, title, genres, base_title, release_year FROM catalog"

PARSE_RATING_LINES = _with(_DELIVERY_CTES) + "SELECT line_no, user_id, movie_id, rating, rated_ts FROM delivery"

CLEAN_MOVIE_RATINGS = _with(_CLEAN_CTES) + "SELECT user_id, movie_id, rating, rated_ts FROM clean"

MERGE_RATING_DELIVERY = _with(_CLEAN_CTES, _DELIVERY_CTES, _MERGED_CTES) + (
    "SELECT user_id, movie_id, rating, rated_ts FROM merged"
)

RATING_QUALITY_REPORT = _with(_CATALOG_CTES, _CLEAN_CTES) + """
SELECT 'rows' AS "check", CAST(count(*) AS BIGINT) AS n_rows FROM movie_ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM movie_ratings
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM movie_ratings
UNION ALL SELECT 'off_scale_rating', count(*) FILTER (
    WHERE rating IS NOT NULL AND NOT isnan(rating)
      AND NOT (rating * 2 = floor(rating * 2) AND rating >= 0.5 AND rating <= 5)) FROM movie_ratings
UNION ALL SELECT 'null_rated_ts', count(*) FILTER (WHERE rated_ts IS NULL) FROM movie_ratings
UNION ALL SELECT 'repeated_rows',
    (SELECT count(*) FROM movie_ratings)
    - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, rated_ts FROM movie_ratings))
UNION ALL SELECT 'superseded_pairs',
    (SELECT count(*) FROM valid_ratings)
    - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM valid_ratings))
UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE c.movie_id IS NULL)
    FROM clean r LEFT JOIN catalog c ON r.movie_id = c.movie_id
UNION ALL SELECT 'no_release_year', count(*) FILTER (WHERE c.movie_id IS NOT NULL AND c.release_year IS NULL)
    FROM clean r LEFT JOIN catalog c ON r.movie_id = c.movie_id
UNION ALL SELECT 'before_release', count(*) FILTER (
    WHERE year(DATE '1970-01-01' + CAST(floor(r.rated_ts / 86400) AS INTEGER)) < c.release_year)
    FROM clean r LEFT JOIN catalog c ON r.movie_id = c.movie_id
"""

FEATURED_RATINGS = _FEATURED + (
    "SELECT user_id, movie_id, rating, rated_ts, title, genres, release_year, rating_year, age_years "
    "FROM featured"
)

GENRE_LONG_RATINGS = _GENRE_LONG + (
    "SELECT user_id, movie_id, genre, rating, release_year, rating_year, age_years FROM genre_long"
)

TABLE_SHAPE = _FEATURED + "SELECT count(*) AS n_rows, 9 AS n_columns FROM featured"


def _column_summary_part(col: str) -> str:
    present = f"{col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))"
    return f"""SELECT '{col}' AS column_name,
  count(*) FILTER (WHERE {present}) AS n_present,
  count(*) FILTER (WHERE NOT ({present}) OR {col} IS NULL) AS n_missing,
  min(CAST({col} AS DOUBLE)) FILTER (WHERE {present}) AS min,
  quantile_cont(CAST({col} AS DOUBLE), 0.25) FILTER (WHERE {present}) AS q1,
  quantile_cont(CAST({col} AS DOUBLE), 0.5) FILTER (WHERE {present}) AS median,
  avg(CAST({col} AS DOUBLE)) FILTER (WHERE {present}) AS mean,
  quantile_cont(CAST({col} AS DOUBLE), 0.75) FILTER (WHERE {present}) AS q3,
  max(CAST({col} AS DOUBLE)) FILTER (WHERE {present}) AS max
FROM movie_ratings"""


COLUMN_SUMMARY = "\nUNION ALL\n".join(
    _column_summary_part(c) for c in ("user_id", "movie_id", "rating", "rated_ts")
)

MISSING_CELLS = """
SELECT user_id, movie_id, rating, rated_ts, user_id + movie_id + rating + rated_ts AS total FROM (
  SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE movie_id IS NULL) AS movie_id,
         count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS rating,
         count(*) FILTER (WHERE rated_ts IS NULL) AS rated_ts
  FROM movie_ratings)
"""

DISTINCT_COUNTS = _FEATURED + (
    "SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, "
    "count(DISTINCT title) AS n_titles FROM featured"
)

DISTINCT_GENRES = _GENRE_LONG + "SELECT count(DISTINCT genre) AS n_genres FROM genre_long"

RATINGS_PER_MOVIE = _FEATURED + "SELECT movie_id, count(*) AS n FROM featured GROUP BY movie_id"

RATINGS_PER_USER = _FEATURED + "SELECT user_id, count(*) AS n FROM featured GROUP BY user_id"

GLOBAL_MEAN = _FEATURED + "SELECT count(*) AS n, avg(rating) AS mu FROM featured"

RATING_DISTRIBUTION = _FEATURED + """
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM featured) AS share
FROM featured GROUP BY rating ORDER BY n DESC, rating
"""

GENRE_COUNTS = _GENRE_LONG + "SELECT genre, count(*) AS n FROM genre_long GROUP BY genre"

TOP_GENRES = _GENRE_LONG + """
SELECT genre, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT genre, count(*) AS n FROM genre_long GROUP BY genre)
QUALIFY rank() OVER (ORDER BY n DESC) <= 10
"""

GENRE_RATING_COUNTS = _GENRE_LONG + (
    "SELECT genre, rating, count(*) AS n FROM genre_long GROUP BY genre, rating ORDER BY n DESC"
)

GENRE_ORDER_BY_MEAN = _GENRE_LONG + """
SELECT genre, n, mean_rating,
       CAST(row_number() OVER (ORDER BY mean_rating, genre) AS INTEGER) AS position
FROM (SELECT genre, count(*) AS n, avg(rating) AS mean_rating FROM genre_long GROUP BY genre)
"""

TOP_MOVIES_PER_GENRE = _GENRE_LONG + """
SELECT genre, movie_id, n, CAST(rank() OVER (PARTITION BY genre ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT genre, movie_id, count(*) AS n FROM genre_long GROUP BY genre, movie_id)
QUALIFY rank() OVER (PARTITION BY genre ORDER BY n DESC) <= 3
"""

TOP_MOVIES = _FEATURED + """
SELECT movie_id, title, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT movie_id, title, count(*) AS n FROM featured GROUP BY movie_id, title)
QUALIFY rank() OVER (ORDER BY n DESC) <= 10
"""

GENRE_TREND = _GENRE_LONG + """
SELECT genre, rating_year, count(*) AS n FROM genre_long WHERE rating > 4
GROUP BY genre, rating_year HAVING count(*) > 1000
"""

RATING_YEAR_COUNTS = _FEATURED + (
    "SELECT rating, rating_year, count(*) AS n FROM featured GROUP BY rating, rating_year ORDER BY n DESC"
)

TOP_RATING_PER_YEAR = _FEATURED + """
SELECT rating_year, rating, n
FROM (SELECT rating, rating_year, count(*) AS n FROM featured GROUP BY rating, rating_year)
QUALIFY n = max(n) OVER (PARTITION BY rating_year)
"""

MEAN_BY_RATING_YEAR = _FEATURED + (
    "SELECT rating_year, count(*) AS n, avg(rating) AS mean_rating FROM featured GROUP BY rating_year"
)

MEAN_BY_RELEASE_YEAR = _FEATURED + (
    "SELECT release_year, count(*) AS n, avg(rating) AS mean_rating FROM featured GROUP BY release_year"
)

MEAN_BY_AGE = _FEATURED + """
SELECT age_years, count(*) AS n, avg(rating) AS mean_rating FROM featured
GROUP BY age_years ORDER BY mean_rating DESC, age_years
"""

MEAN_ERROR_BARS = _FEATURED + """
SELECT "by", year, n, mean_rating, se, mean_rating - 2 * se AS lower, mean_rating + 2 * se AS upper
FROM (
  SELECT 'release_year' AS "by", release_year AS year, count(*) AS n, avg(rating) AS mean_rating,
         CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
  FROM featured GROUP BY release_year
  UNION ALL
  SELECT 'rating_year', rating_year, count(*), avg(rating),
         CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END
  FROM featured GROUP BY rating_year)
"""

ATTACH_GROUP_STATS = _FEATURED + """
SELECT f.user_id, f.movie_id, f.release_year, f.rating, g.group_n, g.group_mean, g.group_se
FROM featured f JOIN (
  SELECT release_year, count(*) AS group_n, avg(rating) AS group_mean,
         CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS group_se
  FROM featured GROUP BY release_year) g ON f.release_year = g.release_year
"""

ATTACH_GLOBAL_STATS = _GENRE_LONG + """
SELECT l.user_id, l.movie_id, l.genre, l.rating, a.all_n, a.all_mean, a.all_se
FROM genre_long l CROSS JOIN (
  SELECT count(*) AS all_n, avg(rating) AS all_mean,
         CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS all_se
  FROM genre_long) a
"""

FIRST_ROWS = _FEATURED + """
SELECT user_id, movie_id, rating, rated_ts, title, genres, release_year, rating_year, age_years
FROM featured ORDER BY user_id, movie_id LIMIT 10
"""

GENRE_BOXPLOT_STATS = _GENRE_LONG + """,
box AS (
  SELECT genre, count(*) AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3, avg(rating) AS mean_rating
  FROM genre_long
  WHERE genre IN ('Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary',
                  'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'IMAX', 'Musical', 'Mystery', 'Romance',
                  'Sci-Fi', 'Thriller', 'War', 'Western')
  GROUP BY genre
)
SELECT b.genre, b.n, b.q1, b.median, b.q3,
       min(l.rating) FILTER (WHERE l.rating >= b.q1 - 1.5 * (b.q3 - b.q1)) AS whisker_low,
       max(l.rating) FILTER (WHERE l.rating <= b.q3 + 1.5 * (b.q3 - b.q1)) AS whisker_high,
       count(*) FILTER (WHERE l.rating < b.q1 - 1.5 * (b.q3 - b.q1)
                           OR l.rating > b.q3 + 1.5 * (b.q3 - b.q1)) AS n_outliers,
       b.mean_rating,
       CAST(row_number() OVER (ORDER BY b.mean_rating, b.genre) AS INTEGER) AS position
FROM box b JOIN genre_long l ON l.genre = b.genre
GROUP BY b.genre, b.n, b.q1, b.median, b.q3, b.mean_rating
"""


def _count_histogram(key: str) -> str:
    return _FEATURED + f""",
vals AS (SELECT log10(count(*)) AS v FROM featured GROUP BY {key}),
rng AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS nv, (max(v) - min(v)) / 29 AS w FROM vals),
idx AS (
  SELECT CAST(ceil(lo / w - 1.5) AS INTEGER) AS j_lo, CAST(ceil(hi / w - 1.5) AS INTEGER) AS j_hi
  FROM rng WHERE hi > lo
),
binned AS (
  SELECT greatest(CAST(ceil(v / w - 1.5) AS INTEGER), j_lo) - j_lo AS bin, count(*) AS c
  FROM vals, rng, idx GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin, (b.bin + j_lo + 0.5) * w AS x_low, (b.bin + j_lo + 1.5) * w AS x_high,
       CAST(coalesce(c, 0) AS BIGINT) AS count, coalesce(c, 0) / (nv * w) AS density
FROM idx, rng, (SELECT unnest(range(0, (SELECT j_hi - j_lo + 1 FROM idx))) AS bin) b
LEFT JOIN binned USING (bin)
UNION ALL
SELECT 0, lo, lo, nv, NULL FROM rng WHERE hi = lo
"""


MOVIE_COUNT_HISTOGRAM = _count_histogram("movie_id")
USER_COUNT_HISTOGRAM = _count_histogram("user_id")


def _count_density(key: str) -> str:
    return _FEATURED + f""",
vals AS (SELECT log10(count(*)) AS v FROM featured GROUP BY {key}),
mom AS (
  SELECT count(*) AS nv, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd,
         (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.34 AS iqr_s
  FROM vals
),
bw AS (
  SELECT nv, lo, hi,
         0.9 * (CASE WHEN coalesce(least(sd, iqr_s), 0) > 0 THEN least(sd, iqr_s)
                     WHEN coalesce(sd, 0) > 0 THEN sd
                     WHEN lo <> 0 THEN abs(lo) ELSE 1 END) * pow(nv, -0.2) AS h
  FROM mom
),
grid AS (
  SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 511 AS x
  FROM bw, (SELECT unnest(range(0, 512)) AS j)
)
SELECT g.point, g.x, sum(exp(-0.5 * pow((g.x - v.v) / h, 2)) / sqrt(2 * pi())) / (nv * h) AS density
FROM grid g, vals v, bw GROUP BY g.point, g.x, nv, h
"""


MOVIE_COUNT_DENSITY = _count_density("movie_id")
USER_COUNT_DENSITY = _count_density("user_id")

# The typed delivery events and their running counts, as the streams end up.
STREAM_RATING_INGEST = _with(_DELIVERY_CTES) + """
SELECT user_id, movie_id, rating, rated_ts, min(line_no) AS first_line_no
FROM delivery GROUP BY user_id, movie_id, rating, rated_ts
"""

STREAM_MOVIE_RATING_COUNTS = _with(_DELIVERY_CTES) + """
SELECT movie_id, count(*) AS n, max(rated_ts) AS latest_ts
FROM (SELECT DISTINCT user_id, movie_id, rating, rated_ts FROM delivery) GROUP BY movie_id
"""

# Exported for the model SQL, which builds on the featured and merged ratings.
FEATURED_PREFIX = _FEATURED
MERGED_RATINGS_PREFIX = _with(_CATALOG_CTES, _CLEAN_CTES, _FEATURED_CTES, _DELIVERY_CTES, _MERGED_CTES)
MERGED_FEATURED_PREFIX = _with(
    _CATALOG_CTES, _CLEAN_CTES, _DELIVERY_CTES, _MERGED_CTES, _featured_from("merged", "featured")
)

# Why each non-blank delivery line is rejected, or null when it is accepted.
_DELIVERY_REASON_CTES = """
delivery_reasons AS (
  SELECT line_no, line,
         CASE WHEN nf <> 4 THEN 'not four ''::'' fields'
              WHEN user_id IS NULL THEN 'user_id is not a whole number'
              WHEN movie_id IS NULL THEN 'movie_id is not a whole number'
              WHEN rating IS NULL THEN 'rating is not a plain decimal number'
              WHEN NOT (rating * 2 = floor(rating * 2) AND rating >= 0.5 AND rating <= 5)
                THEN 'rating off the half-star scale'
              WHEN rated_ts IS NULL OR rated_ts < 0 OR rated_ts > 9999999999
                THEN 'rated_ts is not whole seconds in range'
         END AS reason
  FROM dl_typed
)"""

QUARANTINE_SUMMARY = _with(_CATALOG_CTES, _DELIVERY_CTES, _DELIVERY_REASON_CTES) + f"""
, rating_reasons AS (
  SELECT CASE WHEN rated_ts IS NULL THEN 'null rated_ts'
              WHEN rating IS NULL THEN 'null rating'
              WHEN isnan(rating) THEN 'NaN rating'
              WHEN NOT (rating * 2 = floor(rating * 2) AND rating >= 0.5 AND rating <= 5)
                THEN 'rating off the half-star scale'
         END AS reason
  FROM movie_ratings
),
survey_reasons AS (
  SELECT CASE WHEN label IS NULL THEN 'sex is not a known class'
              WHEN NOT coalesce(height IS NOT NULL AND NOT isnan(height)
                                AND height >= 48 AND height <= 90, false)
                THEN 'height is not a plausible inch value'
         END AS reason
  FROM (SELECT CASE lower(trim(sex, {_WS}))
                    WHEN 'male' THEN 'Male' WHEN 'm' THEN 'Male'
                    WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female' END AS label,
               height
        FROM height_survey)
)
SELECT 'movie_lines' AS source_table, 'movie id is not a whole number' AS reason, count(*) AS n
FROM cat_typed WHERE movie_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'movie_ratings', reason, count(*) FROM rating_reasons WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'rating_lines', reason, count(*) FROM delivery_reasons WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'height_survey', reason, count(*) FROM survey_reasons WHERE reason IS NOT NULL GROUP BY reason
"""

USER_ACTIVITY_BY_YEAR = _FEATURED + """
SELECT user_id, rating_year, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM featured GROUP BY user_id, rating_year
"""

MOVIE_ACTIVITY_BY_YEAR = _FEATURED + """
SELECT movie_id, rating_year, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM featured GROUP BY movie_id, rating_year
"""


def _joined_part(col: str, kind: str) -> str:
    number = f"CAST({col} AS DOUBLE)" if kind == "number" else "CAST(NULL AS DOUBLE)"
    return f"""SELECT '{col}' AS column_name, '{kind}' AS kind, count({col}) AS n_present, count(*) - count({col}) AS n_missing,
  count(DISTINCT {col}) AS n_distinct, min({number}) AS min, quantile_cont({number}, 0.25) AS q1,
  quantile_cont({number}, 0.5) AS median, avg({number}) AS mean, quantile_cont({number}, 0.75) AS q3, max({number}) AS max
FROM joined"""


JOINED_SUMMARY = _with(_CATALOG_CTES, _CLEAN_CTES) + """,
joined AS (SELECT r.*, c.title, c.genres FROM clean r LEFT JOIN catalog c USING (movie_id))
""" + "\nUNION ALL ".join(
    [_joined_part(c, "number") for c in ("user_id", "movie_id", "rating", "rated_ts")]
    + [_joined_part(c, "text") for c in ("title", "genres")])

STREAM_QUARANTINE_COUNTS = _with(_DELIVERY_CTES, _DELIVERY_REASON_CTES) + """
SELECT reason, count(*) AS n FROM delivery_reasons WHERE reason IS NOT NULL GROUP BY reason
"""
