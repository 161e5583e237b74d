-- uses: all_documents, nested_elements
WITH lists AS (
    SELECT index_name, id, '' AS element_id,
           unnest(['title', 'description', 'director', 'actors_names', 'writers_names',
                   'full_name', 'name']) AS field,
           unnest([[title], [description], director, actors_names, writers_names,
                   [full_name], [name]]) AS strings
    FROM all_documents
    UNION ALL
    SELECT index_name, id, element_id, list_name || if(list_name = 'films', '.role', '.name'),
           coalesce(role, [name])
    FROM nested_elements
)
SELECT index_name, id, field, element_id, unnest(strings) AS value FROM lists
