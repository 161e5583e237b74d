-- uses: all_documents, nested_elements
SELECT index_name,
       (SELECT count(*) FROM all_documents d WHERE d.index_name = c.index_name) AS documents,
       (SELECT count(*) FROM nested_elements e WHERE e.index_name = c.index_name) AS nested_entries
FROM (SELECT unnest(['movies', 'person', 'genre']) AS index_name) c
