"""DuckDB reference queries for the jobs in :mod:`likemind.plans.jokes`."""

from likemind.plans.common_sql import (
    TEST_ROW_COUNT_EXPR,
    method_comparison_sql,
    pairs,
    rank_unseen_sql,
    split,
)

JOKE_ROWS_CTE = r"""
joke_fields AS (
    SELECT line_no, regexp_extract(
        raw_line, '^[ \t]*([0-9]{1,18})[ \t]+([0-9]{1,18})[ \t]+(-?[0-9]+(?:\.[0-9]+)?)[ \t]*$', ['u', 'i', 'r']
    ) AS f FROM joke_rating_lines
),
joke_lines AS (
    SELECT line_no, try_cast(f.u AS BIGINT) AS u, try_cast(f.i AS BIGINT) AS i, try_cast(f.r AS DOUBLE) + 0.0 AS r
    FROM joke_fields WHERE r BETWEEN -10 AND 10 OR r = 99
),
jokes AS (SELECT * FROM joke_lines WHERE r <> 99)"""
_CELLS_CTE = (
    f"{JOKE_ROWS_CTE},\ncells AS (SELECT u, i, avg(r) AS r FROM jokes GROUP BY u, i)"
)
_USER_ITEM_GRID = (
    "(FROM (SELECT DISTINCT u FROM cells), (SELECT DISTINCT i FROM cells))"
)

JOKE_RATINGS_INGEST = f"""
WITH {JOKE_ROWS_CTE}
SELECT line_no, CASE WHEN r IS NULL THEN 'rejected' WHEN r = 99 THEN 'not_rated' ELSE 'ok' END AS status,
       u AS user_id, i AS joke_id, nullif(r, 99) AS rating
FROM joke_rating_lines LEFT JOIN joke_lines USING (line_no)"""

JOKE_RATING_MATRIX = f"""
WITH {_CELLS_CTE}
SELECT u AS user_id, row_number() OVER (ORDER BY u) - 1 AS user_index, list(round(r, 9) ORDER BY i) AS ratings
FROM {_USER_ITEM_GRID} LEFT JOIN cells USING (u, i) GROUP BY u"""

JOKE_UNRATED_PAIRS = f"""
WITH {_CELLS_CTE}
SELECT u AS user_id, i AS joke_id, (SELECT avg(r) FROM cells) AS fill_rating
FROM {_USER_ITEM_GRID} ANTI JOIN cells USING (u, i)"""

JOKE_CORRELATION_MATRIX = f"""
WITH {_CELLS_CTE}
SELECT a AS joke_a, b AS joke_b, coalesce(p.n_common, 0) AS n_common, round(pearson, 9) + 0.0 AS correlation,
       coalesce(p.n_common, 0) = (SELECT count(DISTINCT u) FROM cells) AS is_complete
FROM (FROM (SELECT DISTINCT i AS a FROM cells), (SELECT DISTINCT i AS b FROM cells))
LEFT JOIN ({pairs("cells", "i")}) p USING (a, b)"""

JOKE_CUSTOM_SIMILARITY = f"""
WITH {_CELLS_CTE}
SELECT u AS user_id, rank, i AS joke_id, score FROM ({rank_unseen_sql("cells", "i", "mean_absolute")}) WHERE rank <= 5"""

JOKE_METHOD_COMPARISON = f"WITH {_CELLS_CTE}, {method_comparison_sql()}"

JOKE_KNN_SIMILARITY_COMPARISON = f"""
WITH {JOKE_ROWS_CTE},
supported AS (
    FROM jokes QUALIFY count(*) OVER (PARTITION BY u) >= 100
        AND (count(*) OVER (PARTITION BY i) >= 20000 OR 100 * count(*) OVER (PARTITION BY i) >= count(*) OVER ())
),
cells AS (SELECT u, i, avg(r) AS r FROM supported GROUP BY u, i), {split(TEST_ROW_COUNT_EXPR)},
measures AS (SELECT unnest(['pearson', 'cosine', 'msd']) AS measure),
weighted AS (
    SELECT measure, t.u, t.i, c.u AS other, c.r,
           round(CASE measure WHEN 'pearson' THEN pearson WHEN 'cosine' THEN cosine ELSE msd END, 9) AS w
    FROM measures, test t JOIN train c ON c.i = t.i JOIN ({pairs("train", "u")}) p ON p.a = t.u AND p.b = c.u
),
estimates AS (
    SELECT measure, u, i, sum(w * r) / sum(w) AS estimate
    FROM (FROM weighted WHERE w > 0 QUALIFY row_number() OVER (PARTITION BY measure, u, i ORDER BY w DESC, other) <= 40)
    GROUP BY ALL
)
SELECT measure, count(r) AS n_test, count(r) - count(estimate) AS n_impossible,
       avg(abs(coalesce(estimate, (SELECT avg(r) FROM train)) - r)) AS mae
FROM measures LEFT JOIN test ON true LEFT JOIN estimates USING (measure, u, i) GROUP BY measure"""


def _spearman_holdout_sql(
    method: str, entity_col: str, join_key: str, weight_filter: str
) -> str:
    def build_average_rank_expr(table_alias: str) -> str:
        partition_by = f"PARTITION BY x.{entity_col}, y.{entity_col}"
        return f"rank() OVER ({partition_by} ORDER BY {table_alias}.r) + (count(*) OVER ({partition_by}, {table_alias}.r) - 1) / 2"

    ranks_sql = f"""SELECT x.{entity_col} AS a, y.{entity_col} AS b, {build_average_rank_expr("x")} AS x, {build_average_rank_expr("y")} AS y
        FROM train x JOIN train y USING ({join_key}) WHERE x.{entity_col} IN (SELECT {entity_col} FROM test)"""
    return f"""
SELECT '{method}' AS method, t.u AS user_id, t.i AS joke_id, t.r AS rating, count(w) AS n_neighbours,
       CASE WHEN abs(sum(w)) > 1e-9 THEN round(sum(w * n.r) / sum(w), 9) END AS prediction,
       round(prediction - t.r, 9) AS error
FROM test t LEFT JOIN (
    SELECT a, {join_key}, r, w
    FROM (SELECT a, b, corr(x, y) AS w FROM ({ranks_sql}) GROUP BY a, b HAVING min(x) < max(x) AND min(y) < max(y))
    JOIN train ON b = {entity_col} WHERE {weight_filter}
) n ON n.a = t.{entity_col} AND n.{join_key} = t.{join_key} GROUP BY t.u, t.i, t.r"""


JOKE_CUSTOM_SIMILARITY_HOLDOUT = f"""
WITH {JOKE_ROWS_CTE}, cells AS (SELECT u, i, round(avg(r), 9) + 0.0 AS r FROM jokes GROUP BY u, i), {split("100")}
{_spearman_holdout_sql("user_based", "u", "i", "w > 1e-9")} UNION ALL {_spearman_holdout_sql("item_based", "i", "u", "true")}"""
