"""DuckDB reference queries for the jobs in :mod:`likemind.plans.movie_ratings`."""

MOVIE_ROWS_CTE = """
movies AS (
    SELECT user_id AS u, movie_id AS i, rating AS r, rated_at FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
)"""
MOVIE_CELLS_CTE = (
    f"{MOVIE_ROWS_CTE},\ncells AS (SELECT u, i, avg(r) AS r FROM movies GROUP BY u, i)"
)

MOVIE_RATINGS_INGEST = """
SELECT user_id, movie_id, CASE WHEN NOT isnan(m.rating) THEN m.rating END AS rating,
       CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
            WHEN m.rating IS NULL OR isnan(m.rating) THEN 'missing_rating'
            WHEN m.rating NOT BETWEEN 1 AND 5 THEN 'off_scale'
            ELSE 'ok' END AS status
FROM movie_ratings m"""

MOVIE_CENTERED_RATINGS = f"""
WITH {MOVIE_CELLS_CTE}
SELECT u AS user_id, i AS movie_id, r AS rating, avg(r) OVER (PARTITION BY u) AS user_mean,
       round(r - avg(r) OVER (PARTITION BY u), 9) + 0.0 AS centered
FROM cells"""

MOVIE_MATRIX_CORNER = f"""
WITH {MOVIE_CELLS_CTE},
users AS (SELECT u, row_number() OVER (ORDER BY u)::INT - 1 AS user_index FROM cells GROUP BY u),
items AS (SELECT i, row_number() OVER (ORDER BY i)::INT - 1 AS movie_index FROM cells GROUP BY i)
SELECT user_index, movie_index, u AS user_id, i AS movie_id, r AS rating
FROM users JOIN items ON user_index < 10 AND movie_index < 10 LEFT JOIN cells USING (u, i)"""
