"""DuckDB reference SQL for the effect fits, predictions, penalty sweep and classifier.

Independent restatements, in plain SQL over the raw tables, of the jobs
whose result does not depend on a seeded selection; used to test the Spark
jobs.  The sequential fit is spelled out one key at a time: each effect is
the shrunken mean residual after the global mean and all earlier effects.
"""

from __future__ import annotations

from marquee.plans.explore_sql import FEATURED_PREFIX, MERGED_FEATURED_PREFIX

# The penalty grid: 0 to 15 in steps of 0.5.
_GRID = "(SELECT unnest(range(0, 31)) * 0.5 AS lam)"


def effect_tables(source: str, lam: str) -> str:
    """CTEs mu, e1..e4 fitting the four sequential effects on ``source`` with penalty ``lam``.

    ``lam`` is a SQL expression; with the grid CTE ``grid`` it may be ``g.lam``
    and every table then carries a ``lam`` column.
    """
    return f""",
grid AS (SELECT {lam} AS lam),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM {source}),
e1 AS (
  SELECT g.lam, t.movie_id, sum(t.rating - m.mu) / (count(*) + g.lam) AS b, count(*) AS n
  FROM {source} t, mu m, grid g GROUP BY g.lam, t.movie_id
),
e2 AS (
  SELECT e1.lam, t.user_id, sum(t.rating - m.mu - e1.b) / (count(*) + e1.lam) AS b, count(*) AS n
  FROM {source} t CROSS JOIN mu m JOIN e1 ON t.movie_id = e1.movie_id
  GROUP BY e1.lam, t.user_id
),
e3 AS (
  SELECT e1.lam, t.genres, sum(t.rating - m.mu - e1.b - e2.b) / (count(*) + e1.lam) AS b, count(*) AS n
  FROM {source} t CROSS JOIN mu m JOIN e1 ON t.movie_id = e1.movie_id
  JOIN e2 ON t.user_id = e2.user_id AND e2.lam = e1.lam
  GROUP BY e1.lam, t.genres
),
e4 AS (
  SELECT e1.lam, t.age_years,
         sum(t.rating - m.mu - e1.b - e2.b - e3.b) / (count(*) + e1.lam) AS b, count(*) AS n
  FROM {source} t CROSS JOIN mu m JOIN e1 ON t.movie_id = e1.movie_id
  JOIN e2 ON t.user_id = e2.user_id AND e2.lam = e1.lam
  JOIN e3 ON t.genres = e3.genres AND e3.lam = e1.lam
  GROUP BY e1.lam, t.age_years
)"""


_EFFECT_ROWS = """
SELECT 'movie_id' AS key_name, CAST(movie_id AS VARCHAR) AS level, b AS effect, n FROM e1
UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), b, n FROM e2
UNION ALL SELECT 'genres', genres, b, n FROM e3
UNION ALL SELECT 'age_years', CAST(age_years AS VARCHAR), b, n FROM e4
"""

FIT_EFFECTS = FEATURED_PREFIX + effect_tables("featured", "0.0") + _EFFECT_ROWS

FIT_EFFECTS_SHRUNK = FEATURED_PREFIX + effect_tables("featured", "4.5") + _EFFECT_ROWS

REFIT_AFTER_DELIVERY = MERGED_FEATURED_PREFIX + effect_tables("featured", "4.5") + _EFFECT_ROWS + (
    "UNION ALL SELECT 'mu', '', mu, n FROM mu"
)

_SPLIT_BY_YEAR = """,
train AS (SELECT * FROM featured WHERE rating_year <= 2007),
test AS (SELECT * FROM featured WHERE rating_year >= 2008)"""


def split_by_year() -> str:
    """CTEs train and test: featured ratings up to 2007, and later ones."""
    return _SPLIT_BY_YEAR


_PREDICTED = """,
predicted AS (
  SELECT t.user_id, t.movie_id, t.rating, m.mu + e1.b + e2.b + e3.b + e4.b AS prediction
  FROM test t CROSS JOIN mu m
  LEFT JOIN e1 ON t.movie_id = e1.movie_id
  LEFT JOIN e2 ON t.user_id = e2.user_id
  LEFT JOIN e3 ON t.genres = e3.genres
  LEFT JOIN e4 ON t.age_years = e4.age_years
)"""

PREDICT_RATINGS = (
    FEATURED_PREFIX + _SPLIT_BY_YEAR + effect_tables("train", "4.5") + _PREDICTED
    + "SELECT user_id, movie_id, rating, prediction FROM predicted"
)

RMSE_SCORE = (
    FEATURED_PREFIX + _SPLIT_BY_YEAR + effect_tables("train", "4.5") + _PREDICTED
    + """
SELECT sqrt(avg(pow(rating - prediction, 2)) FILTER (WHERE prediction IS NOT NULL)) AS rmse,
       count(*) FILTER (WHERE prediction IS NOT NULL) AS n_scored,
       count(*) FILTER (WHERE prediction IS NULL) AS n_unscored
FROM predicted
"""
)

_SWEEP = (
    FEATURED_PREFIX + _SPLIT_BY_YEAR + effect_tables("train", "g0.lam").replace(
        "grid AS (SELECT g0.lam AS lam)", f"grid AS (SELECT g0.lam AS lam FROM {_GRID} g0)"
    )
    + """,
per_row AS (
  SELECT g.lam, t.rating, m.mu + e1.b AS p1, m.mu + e1.b + e2.b AS p2,
         m.mu + e1.b + e2.b + e3.b AS p3, m.mu + e1.b + e2.b + e3.b + e4.b AS p4
  FROM test t CROSS JOIN mu m
  JOIN grid g ON TRUE
  LEFT JOIN e1 ON t.movie_id = e1.movie_id AND e1.lam = g.lam
  LEFT JOIN e2 ON t.user_id = e2.user_id AND e2.lam = g.lam
  LEFT JOIN e3 ON t.genres = e3.genres AND e3.lam = g.lam
  LEFT JOIN e4 ON t.age_years = e4.age_years AND e4.lam = g.lam
),
sweep AS (
  SELECT d.depth, r.lam, sqrt(avg(pow(r.rating - r.p, 2))) AS rmse, count(r.p) AS n_scored
  FROM (SELECT depth FROM (SELECT unnest(range(1, 5)) AS depth)) d
  JOIN LATERAL (
    SELECT lam, rating,
           CASE d.depth WHEN 1 THEN p1 WHEN 2 THEN p2 WHEN 3 THEN p3 ELSE p4 END AS p
    FROM per_row) r ON TRUE
  GROUP BY d.depth, r.lam
)"""
)

LAMBDA_SWEEP = _SWEEP + "\nSELECT CAST(depth AS INTEGER) AS depth, lam, rmse, n_scored FROM sweep"

BEST_LAMBDA = _SWEEP + """
SELECT CAST(depth AS INTEGER) AS depth, CASE WHEN rmse IS NOT NULL THEN lam END AS lam, rmse FROM sweep
QUALIFY row_number() OVER (PARTITION BY depth ORDER BY rmse NULLS LAST, lam) = 1
"""

# The labeled height sample with validated labels and plausible inch heights.
_SURVEY_CTES = """WITH
labeled AS (
  SELECT subject_id,
         CASE lower(trim(sex, ' ' || chr(9) || chr(13) || chr(10)))
              WHEN 'male' THEN 'Male' WHEN 'm' THEN 'Male'
              WHEN 'female' THEN 'Female' WHEN 'f' THEN 'Female' END AS label,
         height
  FROM height_survey
),
kept AS (
  SELECT subject_id, label, height FROM labeled
  WHERE label IS NOT NULL AND height IS NOT NULL AND NOT isnan(height)
    AND height >= 48 AND height <= 90
)
"""

LOAD_HEIGHT_SURVEY = _SURVEY_CTES + "SELECT subject_id, label, height FROM kept"

CLASS_MOMENTS = _SURVEY_CTES + """
SELECT label, count(*) AS n, avg(height) AS mean_height,
       CASE WHEN count(*) > 1 THEN stddev_samp(height) END AS sd_height
FROM kept GROUP BY label
"""

LABEL_LEVELS = _SURVEY_CTES + """
SELECT label, CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS level
FROM (SELECT DISTINCT label FROM kept)
"""

THRESHOLD_CLASSIFY = _SURVEY_CTES + """
SELECT 62.0 AS cutoff, count(*) AS n,
       avg(CASE WHEN (CASE WHEN height > 62 THEN 'Male' ELSE 'Female' END) = label THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM kept
"""
