"""DuckDB reference queries for the jobs in :mod:`likemind.plans.saved_models`."""

from likemind.plans.articles_sql import STRENGTHS_CTE
from likemind.plans.movie_ratings_sql import MOVIE_CELLS_CTE
from likemind.plans.movie_requests_sql import REQUESTS_CTE

_VECTORS_CTE = """
vectors AS MATERIALIZED (
    SELECT entity_kind, entity_id, bias::DOUBLE AS bias, factors::DOUBLE[] AS v FROM saved_factors
    WHERE len(list_filter(factors, lambda x: isfinite(x))) = len(factors)
      AND if(entity_kind IN ('user', 'movie'), len(factors) = 50 AND isfinite(bias), len(factors) = 20)
),
users AS (SELECT entity_id AS u, bias AS user_bias, v AS p FROM vectors WHERE entity_kind = 'user'),
films AS (SELECT entity_id AS i, bias AS film_bias, v AS q FROM vectors WHERE entity_kind = 'movie'),
persons AS (SELECT entity_id AS person_id, v AS p FROM vectors WHERE entity_kind = 'person'),
articles AS (SELECT entity_id AS content_id, v AS q FROM vectors WHERE entity_kind = 'article')"""
_RAW_SCORE_EXPR = "3.5 + coalesce(user_bias, 0) + coalesce(film_bias, 0) + coalesce(list_dot_product(p, q), 0)"
_PREDICTION_EXPR = f"least(5, greatest(1, {_RAW_SCORE_EXPR}))"
_UNSEEN_ARTICLES_CTE = """
unseen AS (
    SELECT person_id, content_id, round(list_dot_product(p, q), 9) + 0.0 AS score
    FROM (FROM persons, articles) ANTI JOIN article_events USING (person_id, content_id)
)"""

REQUEST_FACTOR_SCORES = f"""
WITH {_VECTORS_CTE}, {REQUESTS_CTE}
SELECT request_id, u AS user_id, i AS movie_id, p IS NOT NULL AS user_known, q IS NOT NULL AS movie_known,
       {_RAW_SCORE_EXPR} AS raw_score, {_PREDICTION_EXPR} AS prediction
FROM requests LEFT JOIN users USING (u) LEFT JOIN films USING (i)"""

SAVED_MOVIE_TOP_LISTS = f"""
WITH {_VECTORS_CTE}, {MOVIE_CELLS_CTE},
scores AS (SELECT u, i, round({_PREDICTION_EXPR}, 9) AS score FROM users, films),
best AS (
    FROM scores ANTI JOIN cells USING (u, i) QUALIFY row_number() OVER (PARTITION BY u ORDER BY score DESC, i) <= 10
),
lists AS (
    SELECT u, list(i ORDER BY score DESC, i) AS ids, list(score ORDER BY score DESC) AS tops FROM best GROUP BY u
)
SELECT u AS user_id, coalesce(ids, []) AS movie_ids, coalesce(tops, []) AS scores
FROM users LEFT JOIN lists USING (u)"""

MOVIE_PRECISION_RECALL_AT_K = f"""
WITH {_VECTORS_CTE}, {MOVIE_CELLS_CTE},
scores AS (
    SELECT u, i, r, round({_PREDICTION_EXPR}, 9) AS score FROM cells LEFT JOIN users USING (u) LEFT JOIN films USING (i)
),
judged AS (
    SELECT u, r >= 3.5 AS relevant,
           score >= 3.5 AND row_number() OVER (PARTITION BY u ORDER BY score DESC, i) <= 10 AS recommended
    FROM scores
)
SELECT u AS user_id, count(*) FILTER (relevant) AS n_relevant, count(*) FILTER (recommended) AS n_recommended,
       count(*) FILTER (relevant AND recommended) AS n_hits,
       n_hits / greatest(n_recommended, 1) AS "precision", n_hits / greatest(n_relevant, 1) AS recall
FROM judged GROUP BY u"""

SAVED_SIMILAR_ARTICLES = f"""
WITH {_VECTORS_CTE},
directed AS (SELECT *, sqrt(list_dot_product(q, q)) AS norm FROM articles WHERE norm > 0),
cosines AS (
    SELECT a.content_id, b.content_id AS similar_id,
           round(list_dot_product(a.q, b.q) / (a.norm * b.norm), 9) + 0.0 AS similarity
    FROM directed a, directed b
)
SELECT content_id, row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, similar_id)::INT AS rank,
       similar_id, similarity
FROM cosines QUALIFY rank <= 10"""

SAVED_ARTICLE_RECOMMENDATIONS = f"""
WITH {_VECTORS_CTE}, {_UNSEEN_ARTICLES_CTE}, {STRENGTHS_CTE},
best AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY score DESC, content_id)::INT AS rank
    FROM unseen QUALIFY rank <= 10
)
SELECT person_id, rank, content_id, title, score FROM best LEFT JOIN titles USING (content_id)"""

SAVED_ARTICLE_AUDIENCES = f"""
WITH {_VECTORS_CTE}, {_UNSEEN_ARTICLES_CTE}
SELECT content_id, row_number() OVER (PARTITION BY content_id ORDER BY score DESC, person_id)::INT AS rank,
       person_id, score
FROM unseen QUALIFY rank <= 10"""

SAVED_ARTICLE_ERRORS = f"""
WITH {_VECTORS_CTE}, {STRENGTHS_CTE}
SELECT person_id, content_id, strength, round(list_dot_product(p, q), 9) + 0.0 AS prediction,
       round(abs(list_dot_product(p, q) - strength), 9) AS abs_error
FROM strengths LEFT JOIN persons USING (person_id) LEFT JOIN articles USING (content_id)"""

REQUEST_MOVIE_LOOKUPS = f"""
WITH {_VECTORS_CTE}, {MOVIE_CELLS_CTE},
targets AS (FROM films WHERE i IN (SELECT movie_id FROM rating_requests)),
lists AS (
    SELECT t.i, 'similar' AS list_name, f.i AS other_id,
           list_dot_product(t.q, f.q) / sqrt(list_dot_product(t.q, t.q) * list_dot_product(f.q, f.q)) AS raw
    FROM targets t, films f WHERE list_dot_product(t.q, t.q) > 0 AND list_dot_product(f.q, f.q) > 0
    UNION ALL SELECT i, 'audience', u, {_RAW_SCORE_EXPR} FROM (FROM targets, users) ANTI JOIN cells USING (u, i)
)
SELECT i AS movie_id, list_name,
       row_number() OVER (PARTITION BY i, list_name ORDER BY round(raw, 9) DESC, other_id)::INT AS rank,
       other_id, round(raw, 9) + 0.0 AS score
FROM lists QUALIFY rank <= 10"""
