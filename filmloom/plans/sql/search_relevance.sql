-- uses: search_match, query_terms, scored_postings
SELECT request_id, id, term, query_tf, tf, dl, df, avgdl, idf, query_tf * p.score AS contribution
FROM search_match JOIN search_requests USING (request_id) JOIN query_terms USING (query_text)
JOIN scored_postings p USING (index_name, field, id, term)
