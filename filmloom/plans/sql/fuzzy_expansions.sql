-- uses: query_terms, close_terms
SELECT request_id, query_term, c.field, c.term, edits,
       1 - edits / least(length(c.term), length(query_term)) AS weight
FROM search_requests JOIN query_terms q USING (query_text) JOIN close_terms c ON query_term = q.term
WHERE kind = 'fuzzy'
  AND c.field IN ('actors_names', 'writers_names', 'title', 'description', 'genre.name')
QUALIFY row_number() OVER (PARTITION BY request_id, query_term, c.field ORDER BY edits, c.term) <= 50
