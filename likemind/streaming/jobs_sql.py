"""DuckDB reference queries for the output of :mod:`likemind.streaming.jobs` after all input is processed."""

from likemind.plans.articles_sql import STRENGTHS_CTE
from likemind.plans.common_sql import paths
from likemind.plans.movie_ratings_sql import MOVIE_CELLS_CTE, MOVIE_ROWS_CTE
from likemind.plans.movie_requests_sql import REQUESTS_CTE

ARTICLE_STRENGTHS = f"WITH {STRENGTHS_CTE} SELECT * FROM strengths"

MOVIE_RATING_CELLS = f"""
WITH {MOVIE_ROWS_CTE}
SELECT u AS user_id, i AS movie_id, avg(r) AS rating, count(*) AS n_ratings FROM movies GROUP BY u, i"""

BEST_CHECKPOINTS = """
SELECT run_name, count(DISTINCT epoch_no) AS n_epochs, max(epoch_no) AS last_epoch,
       first(epoch_no ORDER BY val_accuracy DESC, epoch_no) FILTER (isfinite(val_accuracy)) AS best_epoch,
       max(val_accuracy) FILTER (isfinite(val_accuracy)) AS best_val_accuracy
FROM training_logs GROUP BY run_name"""

REQUEST_SCORING = f"""
WITH {MOVIE_CELLS_CTE}, {REQUESTS_CTE}
SELECT request_id, u AS user_id, i AS movie_id, sum(w * r) / sum(w) AS prediction, count(w) AS n_neighbours
FROM requests LEFT JOIN ({paths("cells", "i", "euclid_squared")}) USING (u, i) GROUP BY request_id, u, i"""
