-- uses: movie_documents, person_documents
WITH lists AS (
    SELECT id, 'genre' AS list_name, genre AS entries FROM movie_documents
    UNION ALL SELECT id, 'actors', actors FROM movie_documents
    UNION ALL SELECT id, 'writers', writers FROM movie_documents
)
SELECT 'movies' AS index_name, id, list_name, unnest(range(len(entries))) AS list_position,
       unnest(entries).id AS element_id, unnest(entries).name AS name, NULL::VARCHAR[] AS role
FROM lists
UNION ALL
SELECT 'person', id, 'films', unnest(range(len(films))), unnest(films).id, NULL, unnest(films).role
FROM person_documents
