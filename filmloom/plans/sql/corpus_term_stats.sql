-- uses: postings, corpus_field_stats
SELECT index_name, field, term, count(*) AS df, sum(tf)::BIGINT AS total_tf,
       ln(1 + (units - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) AS idf
FROM postings JOIN corpus_field_stats USING (index_name, field)
GROUP BY index_name, field, term, units
