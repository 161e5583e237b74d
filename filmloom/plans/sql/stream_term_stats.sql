-- uses: corpus_term_stats_after_changes
SELECT field, term, df, total_tf FROM corpus_term_stats_after_changes
WHERE field IN ('title', 'description')
