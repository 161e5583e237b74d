-- uses: query_terms, close_terms
WITH clauses AS (
    SELECT request_id, kind, index_name, field, query_text FROM search_requests WHERE kind = 'match'
    UNION ALL
    SELECT request_id, kind, index_name, unnest(must).field, unnest(must).query_text
    FROM search_requests WHERE kind IN ('must', 'nested')
), searched AS (
    SELECT request_id, index_name, field, query_text FROM clauses
    WHERE (field LIKE '%.%') = (kind = 'nested')
    UNION ALL
    SELECT request_id, 'movies',
           unnest(['actors_names', 'writers_names', 'title', 'description',
                   if(kind = 'query_string', 'director', 'genre.name')]),
           query_text
    FROM search_requests WHERE kind IN ('multi_match', 'fuzzy', 'query_string')
), candidates AS (
    SELECT request_id, query_term, term AS suggestion, edits, sum(df)::BIGINT AS df
    FROM (SELECT DISTINCT request_id, index_name, field, term AS query_term
          FROM searched JOIN query_terms USING (query_text))
    JOIN close_terms USING (index_name, field, query_term)
    GROUP BY ALL
)
SELECT * FROM candidates
QUALIFY edits > 0
    AND row_number() OVER (PARTITION BY request_id, query_term ORDER BY edits, df DESC, suggestion) = 1
