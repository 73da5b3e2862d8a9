"""DuckDB reference query for the closed-form (naive Bayes) job in :mod:`likemind.plans.screening_models`."""

from likemind.plans.screenings_sql import SCALED_FEATURES_CTE

SCREENING_NAIVE_BAYES = f"""
WITH {SCALED_FEATURES_CTE},
normals AS (
    SELECT outcome AS class, slot, count(*) AS size, avg(z) AS mean, var_pop(z) + 1e-9 AS variance
    FROM z_scores WHERE split_name = 'train' GROUP BY ALL
),
likelihoods AS (
    SELECT screening_id, class, ln(size) - 0.5 * sum(ln(variance) + (z - mean) ** 2 / variance) AS log_joint
    FROM z_scores JOIN normals USING (slot) GROUP BY screening_id, class, size
),
odds AS (SELECT *, exp(log_joint - max(log_joint) OVER (PARTITION BY screening_id)) AS weight FROM likelihoods)
SELECT screening_id, outcome, round(sum(class * weight) / sum(weight), 9) AS probability,
       (probability > 0.5)::INT AS predicted
FROM test LEFT JOIN odds USING (screening_id) GROUP BY screening_id, outcome"""
