-- uses: source_rows
SELECT table_name, id, title, description, rating, full_name, name, modified, change_id
FROM (
    SELECT *, 'upsert' AS op FROM source_rows
    UNION ALL BY NAME
    SELECT table_name, id, op, change_id, modified, title, description, rating
    FROM entity_changes WHERE table_name = 'film_work'
    UNION ALL BY NAME
    SELECT table_name, id, op, change_id, modified, full_name
    FROM entity_changes WHERE table_name = 'person'
    UNION ALL BY NAME
    SELECT table_name, id, op, change_id, modified, name
    FROM entity_changes WHERE table_name = 'genre')
WHERE op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC NULLS LAST) = 1
    AND op = 'upsert'
