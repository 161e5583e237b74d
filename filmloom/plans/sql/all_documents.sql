-- uses: movie_documents, person_documents, genre_documents
SELECT 'movies' AS index_name, * FROM movie_documents
UNION ALL BY NAME
SELECT 'person' AS index_name, *, len(films) AS film_count,
       len(flatten([entry.role FOR entry IN films])) AS role_count
FROM person_documents
UNION ALL BY NAME
SELECT 'genre' AS index_name, * FROM genre_documents
