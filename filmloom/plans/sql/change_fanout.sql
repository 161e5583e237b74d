-- uses: changed_rows, change_causes
SELECT source_table, id, modified, count(causes) AS films, count(*) FILTER (causes = 1) AS sole_cause
FROM changed_rows
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY film_work_id) AS causes FROM change_causes)
    USING (source_table, id)
WHERE index_name = 'movies' AND source_table != 'film_work'
GROUP BY ALL
