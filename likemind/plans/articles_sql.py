"""DuckDB reference queries for the jobs in :mod:`likemind.plans.articles`."""

STRENGTHS_CTE = """
shares AS (SELECT * FROM article_shares WHERE event_type = 'CONTENT SHARED'),
titles AS (
    SELECT content_id, first(title ORDER BY event_time, title) AS title
    FROM shares WHERE title IS NOT NULL GROUP BY content_id
),
weights(event_type, weight) AS (
    VALUES ('VIEW', 1), ('LIKE', 2), ('BOOKMARK', 3), ('FOLLOW', 4), ('COMMENT CREATED', 5)
),
strengths AS (
    SELECT person_id, content_id, sum(DISTINCT weight)::INT AS strength, count(*) AS n_events
    FROM article_events JOIN weights USING (event_type) JOIN titles USING (content_id)
    WHERE person_id IS NOT NULL GROUP BY ALL
)"""

_SPARSE_ENTRIES_CTE = f"""{STRENGTHS_CTE},
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY person_id) - 1 AS p, dense_rank() OVER (ORDER BY content_id) - 1 AS a
    FROM strengths
),
entries AS (
    SELECT 'person' AS axis, p AS row_index, person_id AS raw_id, a AS partner, strength FROM numbered
    UNION ALL SELECT 'article', a, content_id, p, strength FROM numbered
)"""

ARTICLE_CATALOGUE_INGEST = f"""
WITH {STRENGTHS_CTE}
SELECT content_id, t.title, count(*) AS n_shares, count(DISTINCT s.title) AS n_titles,
       max(length(body_text))::INT AS body_chars
FROM shares s LEFT JOIN titles t USING (content_id) GROUP BY ALL"""

ARTICLE_EVENT_TYPE_COUNTS = """
SELECT e.event_type, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, e.event_type)::INT AS rank
FROM article_events e JOIN article_shares s USING (content_id)
WHERE s.event_type = 'CONTENT SHARED' AND e.event_type IS NOT NULL GROUP BY e.event_type"""

ARTICLE_ID_ENCODING = """
SELECT person_id, content_id, dense_rank() OVER (ORDER BY person_id) - 1 AS person_index,
       dense_rank() OVER (ORDER BY content_id) - 1 AS content_index, count(*) AS n_events
FROM article_events WHERE person_id IS NOT NULL AND content_id IS NOT NULL GROUP BY person_id, content_id"""

ARTICLE_IMPLICIT_RATINGS = f"""
WITH {STRENGTHS_CTE}
SELECT DISTINCT person_id, content_id, title, strength::DOUBLE AS rating, 15 * strength::DOUBLE AS confidence
FROM strengths JOIN shares USING (content_id) WHERE title IS NOT NULL"""

ARTICLE_TOP_HISTORY = f"""
WITH {STRENGTHS_CTE}
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY strength DESC, content_id)::INT AS rank,
       content_id, title, strength
FROM strengths JOIN titles USING (content_id) QUALIFY rank <= 10"""

ARTICLE_SPARSE_ROW_CHUNKS = f"""
WITH {_SPARSE_ENTRIES_CTE}
SELECT axis, row_index, raw_id, partner // 65536 AS chunk,
       list(partner ORDER BY partner) AS indices, list(strength ORDER BY partner) AS "values"
FROM entries GROUP BY ALL"""

ARTICLE_SPARSE_ROWS = f"""
WITH {_SPARSE_ENTRIES_CTE}
SELECT axis, row_index, raw_id, list(partner ORDER BY partner) AS indices, list(strength ORDER BY partner) AS strengths
FROM entries GROUP BY ALL"""
