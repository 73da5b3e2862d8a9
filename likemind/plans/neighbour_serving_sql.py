"""DuckDB reference queries for the jobs in :mod:`likemind.plans.neighbour_serving`."""

from likemind.plans.common_sql import paths
from likemind.plans.movie_ratings_sql import MOVIE_CELLS_CTE
from likemind.plans.movie_requests_sql import REQUESTS_CTE


def _predictions_sql(model_name: str, subject: str, measure: str) -> str:
    return f"""
SELECT '{model_name}' AS model_name, request_id, u AS user_id, i AS movie_id,
       coalesce(sum(w * r) / sum(w), (SELECT avg(r) FROM cells)) AS prediction,
       count(w)::INT AS n_neighbours, count(w) = 0 AS was_impossible
FROM requests LEFT JOIN (
    SELECT * FROM ({paths("cells", subject, f"round({measure}, 9)")}) SEMI JOIN requests USING (u, i) WHERE w > 0
    QUALIFY row_number() OVER (PARTITION BY u, i ORDER BY w DESC, other) <= 40
) USING (u, i) GROUP BY request_id, u, i"""


MOVIE_KNN_MODEL_DEPLOYMENT = f"""
WITH {MOVIE_CELLS_CTE}, {REQUESTS_CTE}
{_predictions_sql("user_pearson", "u", "pearson")} UNION ALL {_predictions_sql("item_cosine", "i", "cosine")}"""
