-- uses: source_rows
SELECT * FROM (
    SELECT * FROM source_rows
    UNION ALL BY NAME SELECT * FROM entity_changes WHERE op = 'upsert' AND modified IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY change_id DESC NULLS LAST) = 1
