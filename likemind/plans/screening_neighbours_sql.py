"""DuckDB reference queries for the jobs in :mod:`likemind.plans.screening_neighbours`."""

from likemind.plans.screenings_sql import SCALED_FEATURES_CTE

_NEIGHBOUR_RANK_EXPR = """row_number() OVER (
        PARTITION BY q.screening_id ORDER BY round(list_distance(q.v, t.v) ** 2, 9), t.screening_id
    )"""

SCREENING_KNN_CLASSIFIER = f"""
WITH {SCALED_FEATURES_CTE},
nearest AS (SELECT q.screening_id, t.outcome AS vote FROM test q, train t QUALIFY {_NEIGHBOUR_RANK_EXPR} <= 11)
SELECT screening_id, outcome, avg(vote) AS probability, (avg(vote) > 0.5)::INT AS predicted
FROM test LEFT JOIN nearest USING (screening_id) GROUP BY ALL"""

SCREENING_KNN_K_SWEEP = f"""
WITH {SCALED_FEATURES_CTE},
nearest AS (
    SELECT q.screening_id, q.split_name, q.outcome, t.outcome AS vote, {_NEIGHBOUR_RANK_EXPR} AS place
    FROM scaled q, train t QUALIFY place <= 14
),
verdicts AS (
    SELECT split_name, k::INT AS k, (avg(vote) > 0.5)::INT = outcome AS correct
    FROM nearest JOIN range(1, 15) ks(k) ON place <= k GROUP BY screening_id, split_name, outcome, k
)
SELECT split_name, k, count(*) AS n_rows, count(*) FILTER (correct) AS n_correct, n_correct / n_rows AS accuracy,
       n_correct = max(n_correct) OVER (PARTITION BY split_name) AS is_best
FROM verdicts GROUP BY split_name, k"""

SCREENING_KNN_GRID_SEARCH = f"""
WITH {SCALED_FEATURES_CTE},
folded AS (SELECT *, (row_number() OVER (PARTITION BY outcome ORDER BY shuffle) - 1) % 5 AS fold FROM train),
nearest AS (
    SELECT q.screening_id, q.fold, q.outcome, t.outcome AS vote, {_NEIGHBOUR_RANK_EXPR} AS place
    FROM folded q JOIN folded t ON q.fold <> t.fold QUALIFY place <= 49
),
verdicts AS (
    SELECT fold, k::INT AS k, (avg(vote) > 0.5)::INT = outcome AS correct
    FROM nearest JOIN range(1, 50) ks(k) ON place <= k GROUP BY screening_id, fold, outcome, k
)
SELECT k, avg(accuracy) AS mean_accuracy, row_number() OVER (ORDER BY round(avg(accuracy), 9) DESC, k) = 1 AS is_best
FROM (SELECT k, avg(correct::INT) AS accuracy FROM verdicts GROUP BY fold, k) GROUP BY k"""
