-- uses: corpus_tokens, token_terms
SELECT token, term, dropped_by, sum(occurrences)::BIGINT AS occurrences
FROM corpus_tokens JOIN token_terms USING (token) GROUP BY ALL
