-- uses: polled_upserts
WITH seen AS (
    SELECT * FROM polled_upserts WHERE modified > coalesce(cursor_at, '-infinity')
)
SELECT change_id, table_name, id, modified, cursor_at,
       EXISTS (FROM seen s WHERE s.table_name = p.table_name AND s.id = p.id
                             AND s.change_id > p.change_id) AS healed
FROM polled_upserts p ANTI JOIN seen USING (change_id)
