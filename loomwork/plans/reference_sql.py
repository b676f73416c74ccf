"""Reference SQL that states, independently of the Spark code, what several jobs return.

Each constant is a DuckDB query over the raw tables registered as views under their own names
(``viewers``, ``films``, ``film_ratings``, ``page_lines``, ``point_lines``, ``matrix_entries``,
``delivery_lines``). The test
suite runs them next to the Spark jobs and compares the rows. They are written plainly, with window
functions and full sorts, which is fine for a check on small data and is not how the jobs run.
"""

from __future__ import annotations

# Valid rating row: ids and timestamp present, rating trimmed of spaces exactly one of 1 to 5.
_VALID = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL "
    "AND trim(rating, ' ') IN ('1', '2', '3', '4', '5')"
)
_EVENTS = f"""events AS (
  SELECT DISTINCT user_id, movie_id, CAST(trim(rating, ' ') AS INTEGER) AS rating, timestamp
  FROM film_ratings WHERE {_VALID})"""
_CURRENT = f"""{_EVENTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS versions
  FROM events),
current AS (SELECT user_id, movie_id, rating, timestamp, versions FROM ranked WHERE rn = 1)"""


def _strict_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def _year(date: str) -> str:
    return f"CAST(COALESCE({_strict_int(f'right({date}, 4)')}, 1900) AS INTEGER)"


def _film_id(id_: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({id_}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({id_}, ' ') AS BIGINT) END)"


def _title(name: str) -> str:
    return f"NULLIF(regexp_replace(trim({name}, ' '), ' \\([0-9]{{4}}\\)$', ''), '')"


def _utc(ts: str) -> str:
    return f"make_timestamp(CAST({ts} AS BIGINT) * 1000000)"


MOVIES_PER_YEAR = f"""
SELECT {_year('date')} AS release_year, COUNT(*) AS films FROM films GROUP BY 1 ORDER BY 1
"""

MEDIAN_YEAR = f"""
SELECT CAST(median({_year('date')}) AS DOUBLE) AS median_year, COUNT(*) AS films FROM films
"""

IMPUTE_YEAR = f"""
WITH y AS (SELECT {_film_id('id')} AS movie_id, {_year('date')} AS release_year FROM films),
fill AS (SELECT CAST(median(release_year) AS DOUBLE) AS f FROM y WHERE release_year <> 1900)
SELECT movie_id, release_year,
       CASE WHEN release_year = 1900 THEN (SELECT f FROM fill) ELSE CAST(release_year AS DOUBLE) END AS year,
       release_year = 1900 AS imputed
FROM y
"""

INGEST_FILMS = f"""
SELECT {_film_id('id')} AS movie_id, {_title('name')} AS title, {_year('date')} AS release_year,
       NULLIF(url, '') AS url
FROM films WHERE {_film_id('id')} IS NOT NULL
"""

_CLEAN_VIEWERS = f"""
SELECT no,
       CASE WHEN {_strict_int('age')} BETWEEN 1 AND 120 THEN {_strict_int('age')} END AS age,
       CASE WHEN upper(trim(gender, ' ')) IN ('M', 'F') THEN upper(trim(gender, ' ')) END AS gender,
       lower(NULLIF(trim(occupation, ' '), '')) AS occupation,
       NULLIF(trim(zipCode, ' '), '') AS zip_code
FROM viewers
"""

INGEST_VIEWERS = f"""
SELECT *, age IS NOT NULL AND gender IS NOT NULL AND occupation IS NOT NULL AS valid
FROM ({_CLEAN_VIEWERS})
"""

FIRST_ROWS = "SELECT * FROM viewers ORDER BY no LIMIT 20"

OCCUPATION_DICTIONARY = """
SELECT occupation, CAST(row_number() OVER (ORDER BY occupation) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT occupation FROM viewers WHERE occupation IS NOT NULL)
"""

VIEWER_PROFILE_REPORT = f"""
WITH ages AS (SELECT {_strict_int('age')} AS age FROM viewers),
bins AS (SELECT CAST(b * 5 AS INTEGER) AS bin FROM range(0, 17) t(b)),
binned AS (
  SELECT CAST((ceil(age / 5.0) - 1) * 5 AS INTEGER) AS bin, COUNT(*) AS n
  FROM ages WHERE age BETWEEN 1 AND 85 GROUP BY 1)
SELECT 'rows' AS section, CAST(NULL AS VARCHAR) AS label, COUNT(*) AS value FROM viewers
UNION ALL SELECT 'gender', gender, COUNT(*) FROM viewers GROUP BY gender
UNION ALL SELECT 'occupations', NULL, COUNT(*) FROM (SELECT DISTINCT occupation FROM viewers)
UNION ALL SELECT 'age_bin', CAST(bins.bin AS VARCHAR), COALESCE(n, 0) FROM bins LEFT JOIN binned USING (bin)
"""

RATING_DISTRIBUTION = f"""
SELECT CAST(COALESCE({_strict_int('rating')}, 1) AS INTEGER) AS rating, COUNT(*) AS n FROM film_ratings GROUP BY 1
"""

RATING_RANGE = f"""
SELECT CAST(MIN(COALESCE({_strict_int('rating')}, 1)) AS INTEGER) AS min_rating,
       CAST(MAX(COALESCE({_strict_int('rating')}, 1)) AS INTEGER) AS max_rating,
       COUNT(*) AS rows
FROM film_ratings
"""

INGEST_RATINGS = f"""
WITH {_EVENTS}
SELECT user_id, movie_id, rating, {_utc('timestamp')} AS rated_at, strftime({_utc('timestamp')}, '%Y-%m') AS rated_month
FROM events
"""

UPSERT_RATINGS = f"""
WITH {_CURRENT}
SELECT user_id, movie_id, rating, {_utc('timestamp')} AS rated_at, versions FROM current
"""

READ_TYPED_RATINGS = """
SELECT user_id AS userId, movie_id AS movieId, CAST(trim(rating, ' ') AS FLOAT) AS rating
FROM film_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
  AND regexp_full_match(trim(rating, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
"""

RATING_QUALITY_REPORT = f"""
WITH staged AS (
  SELECT user_id, movie_id, timestamp, trim(rating, ' ') AS r,
         CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_key'
              WHEN timestamp IS NULL THEN 'null_time'
              WHEN trim(rating, ' ') IN ('1', '2', '3', '4', '5') THEN NULL
              ELSE 'bad_rating' END AS failed
  FROM film_ratings),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, timestamp, r) AS copy
  FROM staged WHERE failed IS NULL),
film_ids AS (SELECT DISTINCT {_film_id('id')} AS movie_id FROM films),
reasons AS (
  SELECT failed AS reason FROM staged WHERE failed IS NOT NULL
  UNION ALL
  SELECT CASE WHEN copy > 1 THEN 'repeat'
              WHEN user_id NOT IN (SELECT no FROM viewers) THEN 'unknown_viewer'
              WHEN movie_id NOT IN (SELECT movie_id FROM film_ids WHERE movie_id IS NOT NULL) THEN 'unknown_film'
              ELSE 'ok' END
  FROM numbered)
SELECT reason, COUNT(*) AS rows FROM reasons GROUP BY reason
"""

MONTHLY_RATING_TREND = f"""
WITH {_EVENTS}
SELECT strftime({_utc('timestamp')}, '%Y-%m') AS month, COUNT(*) AS events, AVG(rating) AS mean_rating,
       COUNT(DISTINCT user_id) AS raters, COUNT(DISTINCT movie_id) AS films
FROM events GROUP BY 1
"""

HEAVY_HITTER_FILMS = f"""
WITH {_EVENTS},
c AS (SELECT movie_id, COUNT(*) AS events FROM events GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, movie_id) AS INTEGER) AS rank, movie_id, events,
       events / (SELECT SUM(events) FROM c) AS share
FROM c ORDER BY events DESC, movie_id LIMIT 10
"""

FILM_RATING_STATS = f"""
WITH {_CURRENT},
cat AS (SELECT {_film_id('id')} AS movie_id, {_title('name')} AS title, {_year('date')} AS release_year FROM films),
per AS (SELECT movie_id, COUNT(*) AS n, AVG(rating) AS mean_rating, MIN(rating) AS min_rating, MAX(rating) AS max_rating
        FROM current GROUP BY movie_id)
SELECT cat.movie_id, title, release_year, COALESCE(n, 0) AS ratings, mean_rating, min_rating, max_rating
FROM cat LEFT JOIN per USING (movie_id) WHERE cat.movie_id IS NOT NULL
"""

TOP_RATED_FILMS = f"""
WITH {_CURRENT},
cat AS (SELECT {_film_id('id')} AS movie_id, {_title('name')} AS title FROM films),
per AS (SELECT movie_id, COUNT(*) AS ratings, AVG(rating) AS mean_rating FROM current GROUP BY movie_id HAVING COUNT(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, ratings, mean_rating
FROM per JOIN cat USING (movie_id)
ORDER BY mean_rating DESC, ratings DESC, movie_id LIMIT 10
"""

RATINGS_BY_RELEASE_YEAR = f"""
WITH {_CURRENT},
cat AS (SELECT {_film_id('id')} AS movie_id, {_year('date')} AS release_year FROM films)
SELECT release_year, COUNT(DISTINCT movie_id) AS films, COUNT(*) AS ratings, AVG(rating) AS mean_rating
FROM current JOIN cat USING (movie_id) GROUP BY release_year
"""

RATINGS_BY_DEMOGRAPHIC = f"""
WITH {_CURRENT},
v AS (SELECT no AS user_id, gender, CAST((ceil(age / 5.0) - 1) * 5 AS INTEGER) AS age_band FROM ({_CLEAN_VIEWERS}))
SELECT gender, age_band, COUNT(*) AS ratings, COUNT(DISTINCT user_id) AS viewers, AVG(rating) AS mean_rating
FROM current JOIN v USING (user_id) GROUP BY gender, age_band
"""

OCCUPATION_RATING_PROFILE = f"""
WITH {_CURRENT},
per AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS s FROM current GROUP BY user_id),
v AS (SELECT no AS user_id, occupation FROM ({_CLEAN_VIEWERS}))
SELECT occupation, COUNT(*) AS members, COUNT(n) AS raters, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS ratings,
       SUM(s) / SUM(n) AS mean_rating
FROM v LEFT JOIN per USING (user_id) GROUP BY occupation
"""

VIEWER_ACTIVITY = f"""
WITH {_CURRENT},
act AS (SELECT user_id, COUNT(*) AS events, COUNT(DISTINCT movie_id) AS films,
               MIN(timestamp) AS f, MAX(timestamp) AS l FROM events GROUP BY user_id),
mean AS (SELECT user_id, AVG(rating) AS mean_rating FROM current GROUP BY user_id)
SELECT user_id, events, films, {_utc('f')} AS first_at, {_utc('l')} AS last_at, mean_rating
FROM act LEFT JOIN mean USING (user_id)
"""

STREAM_FILM_DAILY_COUNTS = f"""
WITH {_EVENTS}
SELECT movie_id, CAST({_utc('timestamp')} AS DATE) AS day, COUNT(*) AS ratings, CAST(SUM(rating) AS BIGINT) AS stars,
       COUNT(DISTINCT user_id) AS raters
FROM events GROUP BY 1, 2
"""

_CELLS = """
cells AS (SELECT name, i, j, SUM(value) AS value FROM matrix_entries WHERE value IS NOT NULL GROUP BY name, i, j),
a AS (SELECT i, j, value FROM cells WHERE name = 'a'),
b AS (SELECT i, j, value FROM cells WHERE name = 'b')"""

COORDINATE_MATRIX_SHAPE = """
SELECT name, MAX(i) + 1 AS num_rows, MAX(j) + 1 AS num_cols, COUNT(*) AS entries, COUNT(DISTINCT (i, j)) AS cells
FROM matrix_entries WHERE value IS NOT NULL GROUP BY name
"""

MATRIX_ADD = f"""
WITH {_CELLS}
SELECT i, j, SUM(value) AS value FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY i, j
"""

MATRIX_TRANSPOSE = f"WITH {_CELLS} SELECT j AS i, i AS j, value FROM a"

MATRIX_COLUMN = f"WITH {_CELLS} SELECT i, value FROM a WHERE j = 0"

MATRIX_MULTIPLY = f"""
WITH {_CELLS}
SELECT a.j AS i, b.j AS j, SUM(a.value * b.value) AS value FROM a JOIN b ON a.i = b.i GROUP BY a.j, b.j
"""

COMPARE_CELLS = f"""
WITH {_CELLS},
f AS (SELECT COALESCE(a.i, b.i) AS i, COALESCE(a.j, b.j) AS j, COALESCE(a.value, 0) AS a, COALESCE(b.value, 0) AS b
      FROM a FULL OUTER JOIN b ON a.i = b.i AND a.j = b.j)
SELECT i, j, a, b, a = b AS eq, a < b AS lt, a <= b AS le, a > b AS gt, a >= b AS ge FROM f
"""

# Positional page points: split on every tab, drop quotes, 27 fields, label 0/1, features '?' or decimal.
_POSITIONAL = """
fields AS (
  SELECT line_no, list_transform(string_split(line, chr(9)), lambda f: replace(f, '"', '')) AS f FROM page_lines),
points AS (
  SELECT line_no, TRY_CAST(f[27] AS DOUBLE) AS label,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features
  FROM fields
  WHERE f[1] <> 'url' AND len(f) = 27 AND f[27] IN ('0', '1')
    AND len(list_filter(f[5:26], lambda x: x <> '?' AND NOT regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?'))) = 0)"""

LABELED_POINTS = f"WITH {_POSITIONAL} SELECT line_no, label, features FROM points"

COLUMN_SUMMARY = f"""
WITH {_POSITIONAL},
cells AS (SELECT UNNEST(range(0, 22)) AS pos, features FROM points),
vals AS (SELECT CAST(pos AS INTEGER) AS pos, features[pos + 1] AS x FROM cells)
SELECT pos, AVG(x) AS mean, MIN(x) AS min, MAX(x) AS max, VAR_SAMP(x) AS variance,
       COUNT(*) FILTER (WHERE x <> 0) AS nonzeros
FROM vals GROUP BY pos
"""

LABELED_POINTS_NONNEGATIVE = f"""
WITH {_POSITIONAL}
SELECT line_no, label, list_transform(features, lambda x: CASE WHEN x < 0 THEN 0.0 ELSE x END) AS features FROM points
"""

PAGE_FEATURE_SCATTER = f"""
WITH {_POSITIONAL},
sums AS (SELECT line_no, list_sum(features[1:11]) AS sx, list_sum(features[11:22]) AS sy FROM points)
SELECT line_no,
       CASE WHEN sx = 0 THEN 0.0 WHEN sx > 0 THEN ln(sx) END AS x,
       CASE WHEN sy = 0 THEN 0.0 WHEN sy > 0 THEN ln(sy) END AS y
FROM sums
"""

RATING_WIDE_TABLE = f"""
WITH {_CURRENT},
people AS (SELECT * FROM ({_CLEAN_VIEWERS}) QUALIFY row_number() OVER (
  PARTITION BY no ORDER BY age NULLS FIRST, gender NULLS FIRST, occupation NULLS FIRST) = 1),
titles AS (SELECT * FROM ({INGEST_FILMS}) QUALIFY row_number() OVER (
  PARTITION BY movie_id ORDER BY title NULLS FIRST, release_year) = 1)
SELECT user_id, c.movie_id, rating, {_utc('timestamp')} AS rated_at, strftime({_utc('timestamp')}, '%Y-%m') AS rated_month,
       age, gender, occupation, title, release_year
FROM current c LEFT JOIN people ON no = user_id LEFT JOIN titles t ON t.movie_id = c.movie_id
"""

VIEWER_RETENTION = f"""
WITH {_EVENTS},
rated AS (SELECT DISTINCT user_id, date_trunc('month', {_utc('timestamp')}) AS month FROM events),
started AS (SELECT user_id, MIN(month) AS start FROM rated GROUP BY user_id),
months AS (SELECT unnest(generate_series((SELECT MIN(month) FROM rated), (SELECT MAX(month) FROM rated), INTERVAL 1 MONTH)) AS month)
SELECT strftime(start, '%Y-%m') AS start_month, CAST(date_diff('month', start, m.month) AS INTEGER) AS months_after,
       COUNT(DISTINCT s.user_id) AS viewers, COUNT(r.user_id) AS active, active / viewers AS share
FROM started s JOIN months m ON m.month >= s.start LEFT JOIN rated r ON r.user_id = s.user_id AND r.month = m.month
GROUP BY start, m.month
"""

STREAM_RATING_QUARANTINE_REPORT = f"""
WITH fields AS (SELECT delivery, string_split(line, chr(9)) AS f FROM delivery_lines WHERE file = 'ratings'),
checked AS (SELECT delivery, CASE
  WHEN len(f) < 4 THEN 'bad_line'
  WHEN NOT COALESCE(regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false) THEN 'null_key'
  WHEN {_strict_int('f[4]')} IS NULL THEN 'null_time'
  WHEN trim(f[3], ' ') NOT IN ('1', '2', '3', '4', '5') THEN 'bad_rating' END AS reason FROM fields)
SELECT delivery, reason, COUNT(*) AS rows FROM checked WHERE reason IS NOT NULL GROUP BY delivery, reason
"""

# Each key is a job name; each value states what that job returns.
REFERENCE_SQL = {
    "movies_per_year": MOVIES_PER_YEAR,
    "median_year": MEDIAN_YEAR,
    "impute_year": IMPUTE_YEAR,
    "ingest_films": INGEST_FILMS,
    "ingest_viewers": INGEST_VIEWERS,
    "first_rows": FIRST_ROWS,
    "occupation_dictionary": OCCUPATION_DICTIONARY,
    "viewer_profile_report": VIEWER_PROFILE_REPORT,
    "rating_distribution": RATING_DISTRIBUTION,
    "rating_range": RATING_RANGE,
    "ingest_ratings": INGEST_RATINGS,
    "upsert_ratings": UPSERT_RATINGS,
    "read_typed_ratings": READ_TYPED_RATINGS,
    "rating_quality_report": RATING_QUALITY_REPORT,
    "monthly_rating_trend": MONTHLY_RATING_TREND,
    "heavy_hitter_films": HEAVY_HITTER_FILMS,
    "film_rating_stats": FILM_RATING_STATS,
    "top_rated_films": TOP_RATED_FILMS,
    "ratings_by_release_year": RATINGS_BY_RELEASE_YEAR,
    "ratings_by_demographic": RATINGS_BY_DEMOGRAPHIC,
    "occupation_rating_profile": OCCUPATION_RATING_PROFILE,
    "viewer_activity": VIEWER_ACTIVITY,
    "rating_wide_table": RATING_WIDE_TABLE,
    "viewer_retention": VIEWER_RETENTION,
    "stream_rating_quarantine_report": STREAM_RATING_QUARANTINE_REPORT,
    "stream_ratings_ingest": INGEST_RATINGS,
    "stream_ratings_upsert": UPSERT_RATINGS,
    "stream_film_daily_counts": STREAM_FILM_DAILY_COUNTS,
    "coordinate_matrix_shape": COORDINATE_MATRIX_SHAPE,
    "matrix_add": MATRIX_ADD,
    "matrix_transpose": MATRIX_TRANSPOSE,
    "matrix_column": MATRIX_COLUMN,
    "matrix_multiply": MATRIX_MULTIPLY,
    "compare_cells": COMPARE_CELLS,
    "labeled_points": LABELED_POINTS,
    "column_summary": COLUMN_SUMMARY,
    "labeled_points_nonnegative": LABELED_POINTS_NONNEGATIVE,
    "page_feature_scatter": PAGE_FEATURE_SCATTER,
}
