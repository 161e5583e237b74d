-- uses: query_terms, scored_postings
SELECT query_text, index_name, id, field, element_id, sum(query_tf * score) AS score
FROM query_terms JOIN scored_postings USING (term) GROUP BY ALL
