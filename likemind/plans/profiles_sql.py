"""DuckDB reference queries for the jobs in :mod:`likemind.plans.profiles`."""

from likemind.plans.books_sql import BOOK_ROWS_CTE
from likemind.plans.jokes_sql import JOKE_ROWS_CTE
from likemind.plans.movie_ratings_sql import MOVIE_ROWS_CTE

_PROFILE_TEMPLATE = """
SELECT '{0}' AS rating_set, count(*) AS n_ratings, count(DISTINCT u) AS n_users, count(DISTINCT i) AS n_items,
       count(DISTINCT (u, i)) AS n_cells, min(r)::DOUBLE AS min_rating, max(r)::DOUBLE AS max_rating,
       avg(r) AS mean_rating, 1 - n_cells / nullif(n_users * n_items, 0) AS sparsity, 100 * sparsity AS sparsity_pct
FROM {0}"""

RATING_SETS_PROFILE = f"""
WITH {MOVIE_ROWS_CTE}, {JOKE_ROWS_CTE}, {BOOK_ROWS_CTE}
{" UNION ALL ".join(_PROFILE_TEMPLATE.format(name) for name in ("movies", "jokes", "books"))}"""

TRAINING_BEST_EPOCHS = """
WITH epochs AS (
    SELECT DISTINCT run_name, epoch_no,
           if(isfinite(t.loss), t.loss, NULL) AS loss, if(isfinite(t.accuracy), t.accuracy, NULL) AS accuracy,
           if(isfinite(t.val_loss), t.val_loss, NULL) AS val_loss,
           if(isfinite(t.val_accuracy), t.val_accuracy, NULL) AS val_accuracy
    FROM training_logs t
)
SELECT *,
       val_accuracy IS NOT NULL AND coalesce(val_accuracy > max(val_accuracy) OVER earlier, true) AS is_saved,
       val_accuracy IS NOT NULL AND row_number() OVER by_accuracy = 1 AS is_best
FROM epochs
WINDOW earlier AS (PARTITION BY run_name ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_accuracy AS (PARTITION BY run_name ORDER BY val_accuracy DESC NULLS LAST, epoch_no)"""
