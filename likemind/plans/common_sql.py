"""SQL fragments shared by the DuckDB reference queries. Cells are ``(u, i, r)``: user, item and rating."""

TEST_ROW_COUNT_EXPR = "(count(*) OVER () + 499) // 500"


def split(test_count_expr: str) -> str:
    """Build the CTEs that split ``cells`` into ``train`` and ``test``."""
    return f"""
split AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || u || ':' || i)) <= {test_count_expr} AS is_test FROM cells
),
train AS (SELECT u, i, r FROM split WHERE NOT is_test),
test AS (SELECT u, i, r FROM split WHERE is_test)"""


def pairs(table: str, entity_col: str, group_key: str = "") -> str:
    """Build a query for all similarity measures of overlapping pairs ``(a, b)`` of users (``u``) or items (``i``)."""
    join_key = "i" if entity_col == "u" else "u"
    group_prefix = f"{group_key}, " if group_key else ""
    return f"""
    SELECT {group_prefix}x.{entity_col} AS a, y.{entity_col} AS b, count(*) AS n_common,
           CASE WHEN max(x.r) - min(x.r) > 1e-12 AND max(y.r) - min(y.r) > 1e-12
                THEN corr(x.r, y.r) END AS pearson,
           sum(x.r * y.r) / nullif(sqrt(sum(x.r * x.r) * sum(y.r * y.r)), 0) AS cosine,
           1 / (1 + sqrt(sum((x.r - y.r) ** 2))) AS euclid,
           1 / (1 + sum((x.r - y.r) ** 2)) AS euclid_squared,
           1 / (1 + avg((x.r - y.r) ** 2)) AS msd,
           1 / (1 + avg(abs(x.r - y.r))) AS mean_absolute
    FROM {table} x JOIN {table} y USING ({group_prefix}{join_key})
    GROUP BY ALL"""


def paths(table: str, entity_col: str, weight_expr: str) -> str:
    """Build a query for every neighbour ``other`` of each ``(u, i)``, with its rating ``r`` and weight ``w``."""
    target_cols = "p.a AS u, c.i" if entity_col == "u" else "c.u, p.a AS i"
    return f"""
    SELECT {target_cols}, p.b AS other, c.r, {weight_expr} AS w
    FROM ({pairs(table, entity_col)}) p JOIN {table} c ON c.{entity_col} = p.b
    WHERE p.a <> p.b"""


def rank_unseen_sql(table: str, entity_col: str, weight_expr: str) -> str:
    """Build a query for the ``score`` and ``rank`` of every unseen item that has a positively weighted neighbour."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY u ORDER BY score DESC, i)::INT AS rank
    FROM (
        SELECT u, i, round(sum(w * r) / sum(w), 9) AS score, count(*) AS n_neighbours
        FROM ({paths(table, entity_col, weight_expr)}) WHERE w > 0 GROUP BY u, i
    ) ANTI JOIN {table} USING (u, i)"""


def method_comparison_sql() -> str:
    """Build SQL comparing user-based and item-based errors for cosine and Euclidean similarity.

    Append the result to a ``WITH`` clause that defines ``cells``.
    """
    queries = (
        f"""
SELECT '{method}' AS method, '{measure}' AS measure, count(*) AS n_total, count(miss) AS n_scored, avg(miss) AS mae
FROM (
    SELECT CASE WHEN abs(sum(w)) > 1e-9 THEN abs(sum(w * p.r) / sum(w) - t.r) END AS miss
    FROM test t LEFT JOIN (FROM ({paths("train", entity_col, f"round({measure}, 9)")}) WHERE {weight_filter}) p USING (u, i)
    GROUP BY u, i, t.r
)"""
        for method, entity_col, weight_filter in (
            ("user_based", "u", "w > 0"),
            ("item_based", "i", "true"),
        )
        for measure in ("cosine", "euclid")
    )
    return split("100") + " UNION ALL ".join(queries)


def item_knn_evaluation_sql(item_col: str) -> str:
    """Build SQL that predicts test ratings from the 40 most correlated items.

    Append the result to a ``WITH`` clause that defines ``cells``.
    """
    return f"""{split(TEST_ROW_COUNT_EXPR)},
nearest AS (
    SELECT * FROM ({paths("train", "i", "round(pearson, 9)")}) SEMI JOIN test USING (u, i) WHERE w > 0
    QUALIFY row_number() OVER (PARTITION BY u, i ORDER BY w DESC, other) <= 40
)
SELECT u AS user_id, i AS {item_col}, t.r AS rating,
       coalesce(sum(w * n.r) / sum(w), (SELECT avg(r) FROM train)) AS prediction,
       count(w)::INT AS n_neighbours, count(w) = 0 AS was_impossible
FROM test t LEFT JOIN nearest n USING (u, i) GROUP BY u, i, t.r"""
