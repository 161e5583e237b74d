-- uses: best_hits
SELECT * EXCLUDE (kind) FROM best_hits WHERE kind = 'query_string'
