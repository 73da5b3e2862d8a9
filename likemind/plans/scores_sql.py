"""DuckDB reference queries for the jobs in :mod:`likemind.plans.scores`."""

_CASES_CTE = """
cases AS (
    SELECT model_name, split_name, true_class, probabilities AS p, list_position(p, list_max(p)) - 1 AS predicted_class
    FROM scored_cases
    WHERE len(list_filter(probabilities, lambda x: x BETWEEN 0 AND 1)) = len(probabilities)
      AND true_class BETWEEN 0 AND len(probabilities) - 1
),
classes AS (SELECT DISTINCT model_name, split_name, unnest([true_class, predicted_class]) AS class FROM cases),
binary_cases AS (SELECT * FROM cases WHERE len(p) = 2)"""

SCORES_CONFUSION_MATRIX = f"""
WITH {_CASES_CTE},
axis AS (FROM classes UNION SELECT model_name, split_name, -1 FROM classes)
SELECT model_name, split_name, a.class AS true_class, b.class AS predicted_class,
       count(*) FILTER (a.class IN (-1, c.true_class) AND b.class IN (-1, c.predicted_class)) AS n_cases
FROM axis a JOIN axis b USING (model_name, split_name) JOIN cases c USING (model_name, split_name)
GROUP BY model_name, split_name, a.class, b.class"""

SCORES_CLASSIFICATION_REPORT = f"""
WITH {_CASES_CTE},
per_class AS (
    SELECT model_name, split_name, class, count(*) FILTER (true_class = class) AS n,
           count(*) FILTER (true_class = class AND predicted_class = class) AS hits,
           hits / greatest(count(*) FILTER (predicted_class = class), 1) AS pr, hits / greatest(n, 1) AS re,
           if(hits = 0, 0, 2 * pr * re / (pr + re)) AS f
    FROM classes JOIN cases USING (model_name, split_name) GROUP BY model_name, split_name, class
)
SELECT model_name, split_name, class::VARCHAR AS entry, pr AS "precision", re AS recall, f AS f1, n AS support
FROM per_class
UNION ALL
SELECT model_name, split_name, 'macro', avg(pr), avg(re), avg(f), sum(n)::BIGINT FROM per_class GROUP BY 1, 2
UNION ALL
SELECT model_name, split_name, 'weighted', sum(pr * n) / sum(n), sum(re * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT
FROM per_class GROUP BY 1, 2
UNION ALL
SELECT model_name, split_name, 'accuracy', sum(hits) / sum(n) AS share, share, share, sum(n)::BIGINT
FROM per_class GROUP BY 1, 2"""

SCORES_ROC_CURVES = f"""
WITH {_CASES_CTE},
steps AS (
    SELECT model_name, split_name, p[2] AS threshold, sum(true_class) AS positives, sum(1 - true_class) AS negatives
    FROM binary_cases GROUP BY ALL
    UNION SELECT model_name, split_name, NULL, 0, 0 FROM binary_cases
)
SELECT model_name, split_name, row_number() OVER down - 1 AS point_no, threshold,
       sum(negatives) OVER down / nullif(sum(negatives) OVER whole, 0) AS fpr,
       sum(positives) OVER down / nullif(sum(positives) OVER whole, 0) AS tpr
FROM steps
WINDOW whole AS (PARTITION BY model_name, split_name),
       down AS (PARTITION BY model_name, split_name ORDER BY threshold DESC NULLS FIRST)"""

SCORES_ROC_AUC = f"""
WITH {_CASES_CTE},
contests AS (
    SELECT model_name, split_name, avg((sign(a.p[2] - b.p[2]) + 1) / 2) AS auc
    FROM binary_cases a JOIN binary_cases b USING (model_name, split_name)
    WHERE a.true_class = 1 AND b.true_class = 0 GROUP BY ALL
)
SELECT model_name, split_name, count(*) FILTER (true_class = 1) AS n_positive,
       count(*) FILTER (true_class = 0) AS n_negative, auc
FROM binary_cases LEFT JOIN contests USING (model_name, split_name) GROUP BY ALL"""

SCORES_GAIN_AND_LIFT = f"""
WITH {_CASES_CTE},
steps AS (
    SELECT model_name, split_name, target_class, p[target_class + 1] AS threshold,
           count(*) AS n, count(*) FILTER (true_class = target_class) AS hits
    FROM binary_cases, (VALUES (0), (1)) t(target_class) GROUP BY ALL
)
SELECT model_name, split_name, target_class, row_number() OVER down AS point_no, threshold,
       sum(n) OVER down / sum(n) OVER whole AS row_share,
       sum(hits) OVER down / nullif(sum(hits) OVER whole, 0) AS gain, gain / row_share AS lift
FROM steps
WINDOW whole AS (PARTITION BY model_name, split_name, target_class),
       down AS (PARTITION BY model_name, split_name, target_class ORDER BY threshold DESC)"""
