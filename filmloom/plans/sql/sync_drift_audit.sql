-- uses: polled_documents, all_documents_after_changes
WITH compared AS (
    SELECT index_name, id,
           CASE WHEN s.id IS NULL THEN 'missing' WHEN t.id IS NULL THEN 'orphaned'
                ELSE 'stale' END AS problem,
           [field FOR field IN ['actors', 'actors_names', 'description', 'director', 'films',
                                'full_name', 'genre', 'imdb_rating', 'name', 'title', 'writers',
                                'writers_names']
            IF json_extract(to_json(s), field) != json_extract(to_json(t), field)] AS fields
    FROM polled_documents s FULL JOIN all_documents_after_changes t USING (index_name, id)
)
SELECT index_name, id, problem,
       if(problem = 'stale', array_to_string(fields, ','), NULL) AS differing_fields
FROM compared WHERE problem != 'stale' OR fields != []
