-- uses: source_rows
WITH upserts AS (
    SELECT DISTINCT change_id, table_name, id, modified, floor(epoch_us(committed_at) / 3.6e9) AS poll
    FROM entity_changes WHERE op = 'upsert' AND table_name IN ('film_work', 'person', 'genre')
)
SELECT *, greatest(
    (SELECT max(modified) FROM source_rows s WHERE s.table_name = u.table_name),
    (SELECT max(modified) FROM upserts e WHERE e.table_name = u.table_name AND e.poll < u.poll)
) AS cursor_at
FROM upserts u
