"""Check which rows model-fitting jobs return on edge-case data, since SQL cannot reproduce the learned values."""

import numpy as np
import pyarrow as pa
import pytest
from likemind.plans.articles_sql import STRENGTHS_CTE
from likemind.plans.books_sql import BOOK_ROWS_CTE
from likemind.plans.common_sql import TEST_ROW_COUNT_EXPR, split
from likemind.plans.jokes import joke_factor_evaluation
from likemind.plans.jokes_sql import JOKE_ROWS_CTE
from likemind.plans.movie_ratings_sql import MOVIE_CELLS_CTE
from likemind.plans.saved_models_sql import (
    SAVED_ARTICLE_RECOMMENDATIONS,
    SAVED_SIMILAR_ARTICLES,
)
from likemind.plans.screenings_sql import SCALED_FEATURES_CTE
from tests.support import assert_same_rows, run_sql

ARTICLE_CELLS_CTE = f"{STRENGTHS_CTE}, cells AS (SELECT person_id AS u, content_id AS i, strength AS r FROM strengths)"
BOOK_CELLS_CTE = f"{BOOK_ROWS_CTE}, cells AS (SELECT DISTINCT u, i FROM book_lines)"
ENTITIES_SQL = f"""WITH {MOVIE_CELLS_CTE}
    SELECT 'user' AS entity_kind, u AS entity_id, count(*) AS n_cells FROM cells GROUP BY u
    UNION ALL SELECT 'movie', i, count(*) FROM cells GROUP BY i"""
SCREENINGS_SQL = (
    f"WITH {SCALED_FEATURES_CTE} SELECT screening_id, split_name, outcome FROM split"
)
NULLABLE_COLUMNS = {"training_rating"}


def split_cells_sql(cells_cte, item_col):
    return f"WITH {cells_cte}, {split(TEST_ROW_COUNT_EXPR)} SELECT u AS user_id, i AS {item_col}, r AS rating, is_test FROM split"


def top_ten_sql(cells_cte, group_col, alias, n_candidates_expr):
    lengths_sql = f"SELECT {group_col} AS {alias}, least(10, {n_candidates_expr}) AS n FROM cells GROUP BY {group_col}"
    return f"WITH {cells_cte} SELECT {alias}, unnest(range(1, n + 1))::INT AS rank FROM ({lengths_sql})"


def unseen(id_col):
    return f"(SELECT count(DISTINCT {id_col}) FROM cells) - count(*)"


def test_joke_evaluation_fits_edge_case_rows_with_low_min_support(spark, awkward_dir):
    result = joke_factor_evaluation(
        spark, awkward_dir, min_user=1, min_joke=1, factors=3
    ).toArrow()
    cells_cte = (
        f"{JOKE_ROWS_CTE}, cells AS (SELECT u, i, avg(r) AS r FROM jokes GROUP BY u, i)"
    )
    assert_same_rows(
        result.drop_columns("prediction"),
        run_sql(awkward_dir, split_cells_sql(cells_cte, "joke_id")),
    )
    assert np.corrcoef(result["prediction"], result["rating"])[0, 1] > 0.8
