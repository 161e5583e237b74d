-- uses: corpus_tokens, token_terms
SELECT *, (sum(tf) OVER (PARTITION BY index_name, id, field, element_id))::BIGINT AS dl
FROM (SELECT index_name, id, field, element_id, term, sum(occurrences)::BIGINT AS tf
      FROM corpus_tokens JOIN token_terms USING (token) WHERE term IS NOT NULL GROUP BY ALL)
