-- uses: postings, corpus_term_stats, corpus_field_stats
SELECT *, idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
FROM postings
JOIN corpus_term_stats USING (index_name, field, term)
JOIN corpus_field_stats USING (index_name, field)
