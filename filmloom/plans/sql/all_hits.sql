-- uses: unit_scores, scored_postings, query_terms, fuzzy_expansions
WITH requests AS (
    SELECT * FROM search_requests
), clauses AS (
    SELECT request_id, kind, index_name, len(must) AS needed,
           unnest(must).field AS field, unnest(must).query_text AS query_text
    FROM requests
), keywords AS (
    SELECT id, query_text,
           ln((count(*) OVER (PARTITION BY field) + 1)
              / (count(*) OVER (PARTITION BY field, query_text) + 0.5::DOUBLE)) AS score
    FROM (SELECT id, unnest(['id', 'title']) AS field, unnest([id, title]) AS query_text
          FROM film_work WHERE modified IS NOT NULL)
    WHERE query_text IS NOT NULL
), candidates AS (
    SELECT request_id, id, score
    FROM requests JOIN unit_scores USING (query_text, index_name, field)
    WHERE kind = 'match' AND field NOT LIKE '%.%'
    UNION ALL
    SELECT request_id, id, score FROM requests JOIN unit_scores u USING (query_text)
    WHERE kind = 'multi_match'
      AND u.field IN ('actors_names', 'writers_names', 'title', 'description', 'genre.name')
    UNION ALL
    SELECT request_id, id, score FROM requests JOIN unit_scores u USING (query_text)
    WHERE kind = 'query_string' AND u.index_name = 'movies' AND u.field NOT LIKE '%.%'
    UNION ALL
    SELECT request_id, id, score FROM requests JOIN keywords USING (query_text)
    WHERE kind = 'query_string'
    UNION ALL
    SELECT e.request_id, p.id, sum(query_tf * weight * score)
    FROM fuzzy_expansions e
    JOIN requests r ON r.request_id = e.request_id
    JOIN query_terms q ON q.query_text = r.query_text AND q.term = e.query_term
    JOIN scored_postings p ON p.field = e.field AND p.term = e.term
    GROUP BY e.request_id, p.id, p.field, p.element_id
    UNION ALL
    SELECT request_id, id, sum(score)
    FROM clauses JOIN unit_scores USING (query_text, index_name, field)
    WHERE kind = 'must' AND field NOT LIKE '%.%'
    GROUP BY request_id, id, needed HAVING count(*) = needed
    UNION ALL
    SELECT request_id, id, avg(score)
    FROM (SELECT request_id, id, sum(score) AS score
          FROM clauses JOIN unit_scores USING (query_text, index_name, field)
          WHERE kind = 'nested' AND field LIKE '%.%'
          GROUP BY request_id, id, field, element_id, needed HAVING count(*) = needed)
    GROUP BY ALL
)
SELECT request_id, id, max(score) AS score FROM candidates GROUP BY ALL
