-- uses: source_rows
WITH link_keys AS (
    SELECT 'person_film_work' AS table_name, unnest(['film_work_id', 'person_id']) AS column_name,
           unnest([film_work_id, person_id]) AS raw_key
    FROM person_film_work
    UNION ALL
    SELECT 'genre_film_work', unnest(['film_work_id', 'genre_id']), unnest([film_work_id, genre_id])
    FROM genre_film_work
), parsed AS (
    SELECT table_name, column_name, raw_key,
           if(regexp_full_match(bare, '([0-9a-fA-F]{4}-?){7}[0-9a-fA-F]{4}'),
              try_cast(replace(bare, '-', '') AS UUID)::VARCHAR, NULL) AS canonical,
           count(*) AS link_rows
    FROM (SELECT *, regexp_replace(raw_key, '^\{(.*)\}$', '\1') AS bare FROM link_keys) GROUP BY ALL
)
SELECT *, EXISTS (FROM source_rows s WHERE s.table_name || '_id' = column_name AND id = canonical) AS resolves
FROM parsed WHERE raw_key IS DISTINCT FROM canonical
