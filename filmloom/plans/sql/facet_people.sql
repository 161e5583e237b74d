-- uses: text_values
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY doc_count DESC, name))::INTEGER AS bucket_rank,
       name, doc_count
FROM (SELECT field, value AS name, count(DISTINCT id) AS doc_count FROM text_values
      WHERE field IN ('director', 'actors_names', 'writers_names') AND value IS NOT NULL GROUP BY ALL)
QUALIFY bucket_rank <= 100
