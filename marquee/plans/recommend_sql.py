"""DuckDB reference SQL for similar movies, recommendations, tastes and the monthly check of a delivery.

Every pair of movies and every pair of user and movie is written out here, which
only small tables allow; used to test the Spark jobs.
"""

from __future__ import annotations

from marquee.plans.explore_sql import FEATURED_PREFIX, MERGED_RATINGS_PREFIX
from marquee.plans.model_sql import effect_tables, split_by_year

_LEFTOVERS = """,
leftovers AS (
  SELECT t.user_id, t.movie_id, t.genres, t.rating - m.mu - e1.b - e2.b AS e
  FROM {source} t CROSS JOIN mu m JOIN e1 USING (movie_id) JOIN e2 USING (user_id)
),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
         sum(a.e * b.e) / sqrt(sum(a.e * a.e) * sum(b.e * b.e)) AS similarity
  FROM leftovers a JOIN leftovers b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 50 AND sum(a.e * a.e) * sum(b.e * b.e) > 0
),
similar_movies AS (
  SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 6) DESC, similar_id) AS INTEGER) AS rank,
         similar_id, n_common, similarity
  FROM pairs QUALIFY rank <= 10
)"""

# The candidates of every user under the effects; {rated} holds what a user has rated.
_BY_EFFECTS = """,
movie_scores AS (
  SELECT movie_id, base_title AS title, e1.b + e3.b + e4.b AS part
  FROM e1 JOIN catalog c USING (movie_id) JOIN e3 ON e3.genres = c.genres JOIN e4 ON e4.age_years = {year} - c.release_year
),
by_effects AS (
  SELECT u.user_id,
         CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY round(s.part, 6) DESC, s.movie_id) AS INTEGER) AS rank,
         s.movie_id, s.title, m.mu + u.b + s.part AS prediction
  FROM e2 u CROSS JOIN movie_scores s CROSS JOIN mu m
  WHERE NOT EXISTS (SELECT 1 FROM {rated} r WHERE r.user_id = u.user_id AND r.movie_id = s.movie_id)
  QUALIFY rank <= 10
)"""

_BY_TASTE = """,
taste_scores AS (
  SELECT l.user_id, s.movie_id, sum(s.similarity * l.e) / (1 + sum(s.similarity)) AS pull
  FROM leftovers l JOIN similar_movies s ON s.similar_id = l.movie_id AND s.similarity > 0
  WHERE NOT EXISTS (SELECT 1 FROM {rated} r WHERE r.user_id = l.user_id AND r.movie_id = s.movie_id)
  GROUP BY l.user_id, s.movie_id
),
by_taste AS (
  SELECT t.user_id, t.movie_id, m.mu + e1.b + e2.b + t.pull AS prediction,
         CAST(row_number() OVER (PARTITION BY t.user_id ORDER BY round(m.mu + e1.b + e2.b + t.pull, 6) DESC, t.movie_id) AS INTEGER) AS rank
  FROM taste_scores t CROSS JOIN mu m JOIN e1 USING (movie_id) JOIN e2 USING (user_id) QUALIFY rank <= 10
)"""

_FITTED = FEATURED_PREFIX + effect_tables("featured", "4.5")
_WITH_SIMILAR = _FITTED + _LEFTOVERS.format(source="featured")

SIMILAR_MOVIES = _WITH_SIMILAR + "SELECT movie_id, rank, similar_id, n_common, similarity FROM similar_movies"

RECOMMEND_MOVIES = _FITTED + _BY_EFFECTS.format(year=2010, rated="clean") + (
    "SELECT user_id, rank, movie_id, title, prediction FROM by_effects")

RECOMMEND_BY_TASTE = _WITH_SIMILAR + _BY_TASTE.format(rated="clean") + """
SELECT user_id, rank, movie_id, base_title AS title, prediction FROM by_taste JOIN catalog USING (movie_id)
"""

USER_GENRE_TASTES = _WITH_SIMILAR + """,
tastes AS (
  SELECT user_id, genre, count(*) AS n, sum(e) / (count(*) + 4.5) AS taste
  FROM (SELECT user_id, e, unnest(string_split(genres, '|')) AS genre FROM leftovers) GROUP BY user_id, genre
)
SELECT user_id, genre, n, taste, CAST(rank() OVER (PARTITION BY user_id ORDER BY round(taste, 6) DESC) AS INTEGER) AS rank FROM tastes
"""

EFFECT_EXTREMES = _FITTED + """,
ranked AS (
  SELECT movie_id, n, b AS effect, CAST(rank() OVER (ORDER BY round(b, 6) DESC) AS INTEGER) AS best,
         CAST(rank() OVER (ORDER BY round(b, 6)) AS INTEGER) AS worst
  FROM e1 WHERE n >= 50
)
SELECT side, rank, movie_id, base_title AS title, n, effect
FROM (SELECT 'best' AS side, best AS rank, movie_id, n, effect FROM ranked WHERE best <= 10
      UNION ALL SELECT 'worst', worst, movie_id, n, effect FROM ranked WHERE worst <= 10) JOIN catalog USING (movie_id)
"""

SCORE_DELIVERY = MERGED_RATINGS_PREFIX + effect_tables("featured", "4.5") + """,
scored AS (
  SELECT make_timestamp(r.rated_ts * 1000000) AS rated, r.rating, m.mu + e1.b + e2.b + e3.b + e4.b AS prediction
  FROM merged r JOIN catalog c USING (movie_id) CROSS JOIN mu m
  LEFT JOIN e1 USING (movie_id) LEFT JOIN e2 USING (user_id) LEFT JOIN e3 ON e3.genres = c.genres
  LEFT JOIN e4 ON e4.age_years = year(make_timestamp(r.rated_ts * 1000000)) - c.release_year
  WHERE year(make_timestamp(r.rated_ts * 1000000)) >= c.release_year
    AND NOT EXISTS (SELECT 1 FROM clean k WHERE k.user_id = r.user_id AND k.movie_id = r.movie_id)
)
SELECT CAST(year(rated) AS INTEGER) AS rating_year, CAST(month(rated) AS INTEGER) AS rating_month, count(prediction) AS n_scored,
       count(*) - count(prediction) AS n_unscored, sqrt(avg(pow(rating - prediction, 2))) AS rmse,
       avg(rating - prediction) AS bias, sqrt(avg(pow(rating - prediction, 2))) < 0.86490 AS passes
FROM scored GROUP BY ALL
"""

RECOMMENDATION_QUALITY = (
    FEATURED_PREFIX + split_by_year() + effect_tables("train", "4.5") + _LEFTOVERS.format(source="train")
    + _BY_EFFECTS.format(year=2008, rated="train") + _BY_TASTE.format(rated="train") + """,
popular AS (
  SELECT u.user_id, s.movie_id, row_number() OVER (PARTITION BY u.user_id ORDER BY s.n DESC, s.movie_id) AS rank
  FROM e2 u CROSS JOIN e1 s
  WHERE NOT EXISTS (SELECT 1 FROM train r WHERE r.user_id = u.user_id AND r.movie_id = s.movie_id) QUALIFY rank <= 10
),
targets AS (
  SELECT user_id, movie_id FROM test WHERE rating > 4 AND movie_id IN (SELECT movie_id FROM e1) AND user_id IN (SELECT user_id FROM e2)
),
judged AS (SELECT user_id, count(*) AS wanted FROM targets GROUP BY user_id),
found AS (
  SELECT 'effects' AS method, user_id, movie_id, rank FROM by_effects
  UNION ALL SELECT 'similar', user_id, movie_id, rank FROM by_taste
  UNION ALL SELECT 'popular', user_id, movie_id, rank FROM popular
),
per_user AS (
  SELECT w.method, j.user_id, j.wanted, count(t.movie_id) AS hits,
         coalesce(sum(1 / log2(f.rank + 1)) FILTER (WHERE t.movie_id IS NOT NULL), 0) AS gain,
         list_sum(list_transform(range(1, least(10, j.wanted) + 1), lambda i: 1 / log2(i + 1))) AS ideal
  FROM (SELECT unnest(['effects', 'similar', 'popular']) AS method) w LEFT JOIN judged j ON TRUE
  LEFT JOIN found f ON f.method = w.method AND f.user_id = j.user_id
  LEFT JOIN targets t ON t.user_id = f.user_id AND t.movie_id = f.movie_id
  GROUP BY w.method, j.user_id, j.wanted
)
SELECT method, count(user_id) AS n_users, avg((hits > 0)::INTEGER) FILTER (WHERE user_id IS NOT NULL) AS hit_rate,
       avg(hits / wanted) AS recall, avg(gain / ideal) AS ndcg,
       (SELECT count(DISTINCT movie_id) FROM found f WHERE f.method = p.method AND f.user_id IN (SELECT user_id FROM judged)) AS n_movies
FROM per_user p GROUP BY method
"""
)
