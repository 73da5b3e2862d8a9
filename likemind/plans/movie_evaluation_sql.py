"""DuckDB reference queries for the jobs in :mod:`likemind.plans.movie_evaluation`."""

from likemind.plans.common_sql import (
    TEST_ROW_COUNT_EXPR,
    item_knn_evaluation_sql,
    pairs,
    rank_unseen_sql,
    split,
)
from likemind.plans.movie_ratings_sql import MOVIE_CELLS_CTE


def _holdout_sql(subject: str, join_key: str, weight_exprs: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in weight_exprs.items()
    )
    return f"""
WITH {MOVIE_CELLS_CTE}, {split("100")},
measures AS (SELECT unnest({list(weight_exprs)}) AS measure),
weighted AS (
    SELECT measure, t.u, t.i, t.r AS truth, c.r, CASE measure {when_clauses} END AS w
    FROM measures, test t JOIN train c ON c.{join_key} = t.{join_key}
    LEFT JOIN ({pairs("train", subject)}) p ON p.a = t.{subject} AND p.b = c.{subject}
),
errors AS (
    SELECT measure, abs(sum(w * r) / sum(w) - truth) AS miss FROM weighted WHERE w > 0 GROUP BY measure, u, i, truth
)
SELECT measure, (SELECT count(*) FROM test) AS n_total, count(miss) AS n_scored, avg(miss) AS mae
FROM measures LEFT JOIN errors USING (measure) GROUP BY measure"""


MOVIE_USER_BASED_HOLDOUT = _holdout_sql(
    "u",
    "i",
    {
        "pearson": "round(pearson, 9)",
        "cosine": "round(cosine, 9)",
        "euclid": "round(euclid, 9)",
        "euclid_all": "coalesce(round(euclid, 9), 1)",
    },
)

MOVIE_ITEM_BASED_HOLDOUT = _holdout_sql(
    "i",
    "u",
    {
        "cosine": "cosine",
        "euclid_squared": "euclid_squared",
        "euclid": "euclid",
        "euclid_all": "coalesce(euclid, 1)",
    },
)

MOVIE_KNN_EVALUATION = f"WITH {MOVIE_CELLS_CTE}, {item_knn_evaluation_sql('movie_id')}"

MOVIE_PERCENTILE_RANKS = f"""
WITH {MOVIE_CELLS_CTE}, {split("100")},
scores AS (
    SELECT 'user_based' AS method, u, i, score FROM ({rank_unseen_sql("train", "u", "cosine")})
    UNION ALL SELECT 'item_based', u, i, score FROM ({rank_unseen_sql("train", "i", "cosine")})
),
grid AS (
    FROM (SELECT unnest(['user_based', 'item_based']) AS method),
         (SELECT DISTINCT u FROM test), (SELECT DISTINCT i FROM cells)
),
lists AS (
    SELECT method, u, i, count(*) OVER (PARTITION BY method, u) AS n_candidates,
           row_number() OVER (PARTITION BY method, u ORDER BY score DESC NULLS LAST, i) AS rank
    FROM (FROM grid ANTI JOIN train USING (u, i)) LEFT JOIN scores USING (method, u, i)
)
SELECT method, u AS user_id, i AS movie_id, rank, n_candidates, 100 * rank / n_candidates AS percentile
FROM lists SEMI JOIN test USING (u, i)"""

MOVIE_KNN_GRID_SEARCH = f"""
WITH {MOVIE_CELLS_CTE},
test AS (SELECT *, (row_number() OVER (ORDER BY md5('42:' || u || ':' || i)) - 1) % 5 AS fold FROM cells),
train AS (SELECT u, i, r, f.fold FROM test t JOIN range(5) f(fold) ON f.fold <> t.fold),
settings AS (FROM (SELECT unnest(['pearson', 'cosine', 'msd']) AS measure), (SELECT unnest([10, 20, 40]) AS k)),
weighted AS (
    SELECT measure, k, t.u, t.i, c.i AS other, c.r,
           round(CASE measure WHEN 'pearson' THEN pearson WHEN 'cosine' THEN cosine ELSE msd END, 9) AS w
    FROM settings, test t JOIN train c ON c.fold = t.fold AND c.u = t.u
    JOIN ({pairs("train", "i", "fold")}) p ON p.fold = t.fold AND p.a = t.i AND p.b = c.i
),
estimates AS (
    SELECT measure, k, u, i, sum(w * r) / sum(w) AS estimate
    FROM (
        FROM weighted WHERE w > 0 QUALIFY row_number() OVER (PARTITION BY measure, k, u, i ORDER BY w DESC, other) <= k
    ) GROUP BY ALL
),
folds AS (
    SELECT measure, k, sqrt(avg((coalesce(estimate, level) - r) ** 2)) AS rmse,
           avg(abs(coalesce(estimate, level) - r)) AS mae
    FROM (FROM settings, test) LEFT JOIN estimates USING (measure, k, u, i)
    LEFT JOIN (SELECT fold, avg(r) AS level FROM train GROUP BY fold) USING (fold)
    GROUP BY measure, k, fold
)
SELECT measure, k, avg(rmse) AS mean_rmse, avg(mae) AS mean_mae,
       rank() OVER (ORDER BY round(avg(rmse), 9)) = 1 AS is_best
FROM folds GROUP BY measure, k"""


def _validation_errors_sql(
    model_name: str, subject: str, measure: str, means: bool = False
) -> str:
    join_key = "i" if subject == "u" else "u"
    rating_expr = "c.r - theirs.level" if means else "c.r"
    is_known_item = "(split_name, i) IN (SELECT (split_name, i) FROM train)"
    prediction_expr = (
        f"if({is_known_item}, level + coalesce(estimate, 0), NULL)"
        if means
        else "estimate"
    )
    return f"""
SELECT '{model_name}' AS model_name, split_name, least(5, greatest(1, coalesce({prediction_expr}, overall))) - r AS miss
FROM test JOIN (SELECT split_name, avg(r) AS overall FROM train GROUP BY ALL) USING (split_name)
LEFT JOIN levels USING (split_name, u)
LEFT JOIN (
    SELECT split_name, u, i, sum(w * value) / sum(w) AS estimate FROM (
        SELECT t.split_name, t.u, t.i, {rating_expr} AS value, round({measure}, 9) AS w
        FROM test t JOIN train c ON c.split_name = t.split_name AND c.{join_key} = t.{join_key}
        JOIN levels theirs ON theirs.split_name = t.split_name AND theirs.u = c.u
        JOIN ({pairs("train", subject, "split_name")}) p
            ON p.split_name = t.split_name AND p.a = t.{subject} AND p.b = c.{subject}
        WHERE w > 0 QUALIFY row_number() OVER (PARTITION BY t.split_name, t.u, t.i ORDER BY w DESC, p.b) <= 40
    ) GROUP BY ALL
) USING (split_name, u, i)"""


MOVIE_KNN_MODEL_VALIDATION = f"""
WITH {MOVIE_CELLS_CTE},
placed AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || u || ':' || i)) - 1 AS place, {TEST_ROW_COUNT_EXPR} AS held FROM cells
),
splits AS (
    SELECT if(fold = 5, 'holdout', 'fold' || fold) AS split_name, u, i, r,
           if(fold = 5, place < held, place % 5 = fold) AS is_test
    FROM placed, range(6) f(fold)
),
train AS (FROM splits WHERE NOT is_test),
test AS (FROM splits WHERE is_test),
levels AS (SELECT split_name, u, avg(r) AS level FROM train GROUP BY ALL),
misses AS (
    {_validation_errors_sql("user_msd", "u", "msd")} UNION ALL {_validation_errors_sql("user_pearson", "u", "pearson")}
    UNION ALL {_validation_errors_sql("item_cosine", "i", "cosine")}
    UNION ALL {_validation_errors_sql("user_msd_means", "u", "msd", means=True)}
    UNION ALL {_validation_errors_sql("user_pearson_means", "u", "pearson", means=True)}
)
SELECT model_name, split_name, count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM misses GROUP BY ALL"""
