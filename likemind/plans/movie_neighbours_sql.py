"""DuckDB reference queries for the jobs in :mod:`likemind.plans.movie_neighbours`."""

from likemind.plans.common_sql import pairs, paths, rank_unseen_sql
from likemind.plans.movie_ratings_sql import MOVIE_CELLS_CTE

_USER_BASED_SQL = rank_unseen_sql("cells", "u", "round(pearson, 9)")
_ITEM_BASED_SQL = rank_unseen_sql("cells", "i", "euclid_squared")

MOVIE_USER_BASED_RECOMMENDATIONS = f"""
WITH {MOVIE_CELLS_CTE}
SELECT u AS user_id, rank, i AS movie_id, score, n_neighbours FROM ({_USER_BASED_SQL}) WHERE rank <= 5"""

MOVIE_ITEM_BASED_RECOMMENDATIONS = f"""
WITH {MOVIE_CELLS_CTE}
SELECT u AS user_id, rank, i AS movie_id, score, n_neighbours FROM ({_ITEM_BASED_SQL}) WHERE rank <= 5"""

MOVIE_MEAN_CENTERED_RECOMMENDATIONS = f"""
WITH {MOVIE_CELLS_CTE},
means AS (SELECT u, avg(r) AS level FROM cells GROUP BY u),
scores AS (
    SELECT p.u, p.i, round(own.level + sum(w * (r - theirs.level)) / sum(w), 9) AS score
    FROM ({paths("cells", "u", "round(pearson, 9)")}) p
    JOIN means own ON own.u = p.u JOIN means theirs ON theirs.u = p.other
    WHERE w > 0 GROUP BY p.u, p.i, own.level
)
SELECT u AS user_id, row_number() OVER (PARTITION BY u ORDER BY score DESC, i)::INT AS rank, i AS movie_id, score
FROM scores ANTI JOIN cells USING (u, i) QUALIFY rank <= 10"""

MOVIE_RECOMMENDATION_OVERLAP = f"""
WITH {MOVIE_CELLS_CTE}
SELECT u AS user_id, i AS movie_id, a.rank AS user_based_rank, b.rank AS item_based_rank
FROM ({_USER_BASED_SQL}) a JOIN ({_ITEM_BASED_SQL}) b USING (u, i) WHERE a.rank <= 20 AND b.rank <= 20"""

MOVIE_ITEM_SIMILARITIES = f"""
WITH {MOVIE_CELLS_CTE}
SELECT a AS movie_a, b AS movie_b, n_common, round(pearson, 9) + 0.0 AS pearson, round(cosine, 9) AS cosine,
       round(euclid, 9) AS euclid, round(euclid_squared, 9) AS euclid_squared, round(msd, 9) AS msd
FROM ({pairs("cells", "i")})"""

MOVIE_USER_SIMILARITIES = f"""
WITH {MOVIE_CELLS_CTE}
SELECT a AS user_id, b AS other_id, n_common, round(pearson, 9) + 0.0 AS similarity
FROM ({pairs("cells", "u")}) WHERE a <> b AND round(pearson, 9) >= 0"""

MOVIE_SIMILARITY_REFRESH = f"""
WITH {MOVIE_CELLS_CTE},
old_cells AS (SELECT u, i, avg(r) AS r FROM movies WHERE rated_at < TIMESTAMP '2024-12-01' GROUP BY u, i)
SELECT a AS movie_a, b AS movie_b, n.n_common, n.euclid_squared AS similarity, o.euclid_squared AS previous_similarity
FROM ({pairs("cells", "i")}) n LEFT JOIN ({pairs("old_cells", "i")}) o USING (a, b) WHERE a < b"""

MOVIE_USER_CORRELATIONS = f"""
WITH {MOVIE_CELLS_CTE}
SELECT a AS user_id, b AS other_id, n_common, round(pearson, 9) + 0.0 AS correlation
FROM ({pairs("cells", "u")}) WHERE pearson IS NOT NULL"""

MOVIE_KNN_RECOMMENDATIONS = f"""
WITH {MOVIE_CELLS_CTE},
nearest AS (
    SELECT * FROM ({paths("cells", "u", "round(pearson, 9)")}) WHERE w > 0
    QUALIFY row_number() OVER (PARTITION BY u, i ORDER BY w DESC, other) <= 40
),
unseen AS (FROM (FROM (SELECT DISTINCT u FROM cells), (SELECT DISTINCT i FROM cells)) ANTI JOIN cells USING (u, i)),
scores AS (
    SELECT u, i, round(coalesce(sum(w * r) / sum(w), (SELECT avg(r) FROM cells)), 9) AS score, count(w)::INT AS n
    FROM unseen LEFT JOIN nearest USING (u, i) GROUP BY u, i
)
SELECT u AS user_id, row_number() OVER (PARTITION BY u ORDER BY score DESC, i)::INT AS rank, i AS movie_id, score,
       n AS n_neighbours
FROM scores QUALIFY rank <= 10"""
