-- uses: query_tokens, token_terms
SELECT query_text, term, count(*) AS query_tf
FROM query_tokens JOIN token_terms USING (token) WHERE term IS NOT NULL GROUP BY ALL
