"""DuckDB reference queries for the jobs in :mod:`likemind.plans.movie_requests`."""

from likemind.plans.common_sql import paths
from likemind.plans.movie_ratings_sql import MOVIE_CELLS_CTE

REQUESTS_CTE = "requests AS (SELECT DISTINCT request_id, user_id AS u, movie_id AS i FROM rating_requests)"


def _nearest_users_cte(measure: str) -> str:
    return f"""
nearest AS (
    SELECT * FROM ({paths("cells", "u", f"round({measure}, 9)")}) SEMI JOIN requests USING (u, i) WHERE w > 0
    QUALIFY row_number() OVER (PARTITION BY u, i ORDER BY w DESC, other) <= 40
)"""


def _normalised_knn_sql(measure: str, stddev_expr: str) -> str:
    return f"""
WITH {MOVIE_CELLS_CTE}, {REQUESTS_CTE}, {_nearest_users_cte(measure)},
levels AS (SELECT u, avg(r) AS level, {stddev_expr} AS spread FROM cells GROUP BY u),
offsets AS (
    SELECT n.u, n.i, sum(w * (r - level) / spread) / sum(w) AS z, count(*) AS n
    FROM nearest n JOIN levels l ON l.u = n.other GROUP BY n.u, n.i
),
answers AS (
    SELECT *, level IS NULL OR i IS NULL OR i NOT IN (SELECT i FROM cells) AS was_impossible
    FROM requests LEFT JOIN levels USING (u) LEFT JOIN offsets USING (u, i)
)
SELECT request_id, u AS user_id, i AS movie_id,
       CASE WHEN was_impossible THEN (SELECT avg(r) FROM cells)
            ELSE least(5, greatest(1, level + spread * coalesce(z, 0))) END AS prediction,
       coalesce(n, 0)::INT AS n_neighbours, was_impossible
FROM answers"""


REQUEST_USER_BASED_PREDICTIONS = f"""
WITH {MOVIE_CELLS_CTE}, {REQUESTS_CTE},
neighbours AS (SELECT * FROM ({paths("cells", "u", "round(pearson, 9)")}) WHERE w > 0)
SELECT request_id, u AS user_id, i AS movie_id, c.r AS known_rating,
       sum(w * n.r) / sum(w) AS prediction, count(w) AS n_neighbours
FROM requests LEFT JOIN cells c USING (u, i) LEFT JOIN neighbours n USING (u, i) GROUP BY ALL"""

REQUEST_ITEM_BASED_PREDICTIONS = f"""
WITH {MOVIE_CELLS_CTE}, {REQUESTS_CTE}
SELECT request_id, u AS user_id, i AS movie_id,
       CASE WHEN abs(sum(w)) > 1e-9 THEN round(sum(w * r) / sum(w), 9) END AS prediction, count(w) AS n_neighbours
FROM requests LEFT JOIN ({paths("cells", "i", "pearson")}) USING (u, i) GROUP BY request_id, u, i"""

REQUEST_KNN_BASIC = f"""
WITH {MOVIE_CELLS_CTE}, {REQUESTS_CTE}, {_nearest_users_cte("msd")}
SELECT request_id, u AS user_id, i AS movie_id,
       coalesce(sum(w * r) / sum(w), (SELECT avg(r) FROM cells)) AS prediction,
       count(w)::INT AS n_neighbours, count(w) = 0 AS was_impossible
FROM requests LEFT JOIN nearest USING (u, i) GROUP BY request_id, u, i"""

REQUEST_KNN_WITH_MEANS = _normalised_knn_sql("pearson", "1")

REQUEST_KNN_WITH_ZSCORE = _normalised_knn_sql(
    "msd",
    "if(max(r) > min(r), stddev_pop(r), (SELECT if(max(r) > min(r), stddev_pop(r), 1) FROM cells))",
)
