-- uses: edit_tokens, token_terms, query_terms
SELECT request_id, id, min(change_id) AS first_change_id,
       count(DISTINCT change_id) AS matching_changes
FROM edit_tokens JOIN token_terms USING (token) JOIN query_terms USING (term)
JOIN search_requests USING (query_text, field)
WHERE kind = 'match' AND index_name = 'movies'
GROUP BY ALL
