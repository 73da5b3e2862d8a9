"""DuckDB reference queries for the jobs in :mod:`likemind.plans.books`."""

from likemind.plans.common_sql import (
    item_knn_evaluation_sql,
    method_comparison_sql,
    pairs,
)

BOOK_ROWS_CTE = """
book_texts AS (
    SELECT line_no, array_to_string(
        list_transform(regexp_extract_all(hex(raw_line), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ) AS line FROM book_rating_lines
),
book_fields AS (
    SELECT line_no, regexp_extract(line, '^([^";]*|"[^"]*");([^";]*|"[^"]*");([^";]*|"[^"]*")$', ['u', 'i', 'r']) AS f
    FROM book_texts
),
book_lines AS (
    SELECT line_no, try_cast(trim(f.u, '"') AS BIGINT) AS u, trim(f.i, '"') AS i, try_cast(trim(f.r, '"') AS INT) AS r
    FROM book_fields
    WHERE regexp_full_match(trim(f.u, '"'), '[0-9]{1,18}') AND trim(f.i, '"') <> ''
      AND regexp_full_match(trim(f.r, '"'), '[0-9]|10')
),
books AS (SELECT * FROM book_lines WHERE r > 0)"""

_SUPPORT_FILTER_CTE = f"""{BOOK_ROWS_CTE},
supported AS (
    SELECT *, count(*) OVER (PARTITION BY u) AS user_ratings, count(*) OVER (PARTITION BY i) AS book_ratings
    FROM books QUALIFY user_ratings >= 10 AND book_ratings >= 10
)"""
SUPPORTED_CELLS_CTE = f"{_SUPPORT_FILTER_CTE},\ncells AS (SELECT u, i, avg(r) AS r FROM supported GROUP BY u, i)"

BOOK_RATINGS_INGEST = f"""
WITH {BOOK_ROWS_CTE}
SELECT line_no, if(r IS NULL, 'rejected', 'ok') AS status, u AS user_id, i AS isbn, r AS rating
FROM book_rating_lines LEFT JOIN book_lines USING (line_no)"""

BOOK_RATING_DISTRIBUTION = f"WITH {BOOK_ROWS_CTE} SELECT r AS rating, count(*) AS n_lines FROM book_lines GROUP BY r"

BOOK_IMPLICIT_RATINGS = f"""
WITH {BOOK_ROWS_CTE}
SELECT u AS user_id, i AS isbn, dense_rank() OVER (ORDER BY i) - 1 AS book_code,
       sum(DISTINCT if(r = 0, 5, r))::INT AS strength
FROM book_lines GROUP BY u, i"""

BOOK_SUPPORT_FILTER = f"""
WITH {_SUPPORT_FILTER_CTE}
SELECT line_no, u AS user_id, i AS isbn, r AS rating, user_ratings, book_ratings FROM supported"""

BOOK_ITEM_SIMILARITIES = f"""
WITH {SUPPORTED_CELLS_CTE}
SELECT a AS isbn, b AS similar_isbn, n_common, euclid_squared AS similarity FROM ({pairs("cells", "i")}) WHERE a <> b"""

BOOK_METHOD_COMPARISON = f"WITH {SUPPORTED_CELLS_CTE}, {method_comparison_sql()}"

BOOK_KNN_EVALUATION = f"WITH {SUPPORTED_CELLS_CTE}, {item_knn_evaluation_sql('isbn')}"
