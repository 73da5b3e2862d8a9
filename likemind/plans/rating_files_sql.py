"""DuckDB reference queries for the jobs in :mod:`likemind.plans.rating_files`."""

from likemind.plans.books_sql import BOOK_ROWS_CTE
from likemind.plans.common_sql import rank_unseen_sql

TEXT_ID_RECOMMENDATIONS = f"""
WITH {BOOK_ROWS_CTE},
cells AS (SELECT u, i, avg(r) AS r FROM books GROUP BY u, i),
ranked AS (
    SELECT 'user_based' AS method, * FROM ({rank_unseen_sql("cells", "u", "round(pearson, 9)")})
    UNION ALL SELECT 'item_based', * FROM ({rank_unseen_sql("cells", "i", "euclid_squared")})
)
SELECT method, u::VARCHAR AS user_name, rank, i AS item_name, score FROM ranked WHERE rank <= 10"""
