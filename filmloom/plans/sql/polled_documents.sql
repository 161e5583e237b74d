-- uses: all_documents, all_documents_after_changes, merge_entity_changes, merged_links, source_rows
-- The documents after a backfill, the logged changes and a second polling cycle.
WITH changed AS (
    SELECT table_name, id FROM merge_entity_changes m
    WHERE modified > (SELECT coalesce(max(modified), '-infinity') FROM source_rows s
                      WHERE s.table_name = m.table_name)
), due AS (
    SELECT if(table_name = 'film_work', 'movies', table_name) AS index_name, id FROM changed
    UNION ALL
    SELECT 'movies', film_work_id FROM merged_links l
    JOIN changed c ON l.table_name = c.table_name || '_film_work'
                  AND coalesce(l.person_id, l.genre_id) = c.id
)
SELECT * FROM (
    SELECT *, 1 AS last_cycle FROM all_documents
    UNION ALL SELECT *, 2 FROM all_documents_after_changes SEMI JOIN due USING (index_name, id))
QUALIFY last_cycle = max(last_cycle) OVER (PARTITION BY index_name, id)
