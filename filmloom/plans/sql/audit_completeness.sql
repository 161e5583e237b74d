-- uses: movie_documents
SELECT id, len(director) = 0 AS no_director, len(actors) = 0 AS no_actors,
       len(writers) = 0 AS no_writers, len(genre) = 0 AS no_genre,
       title IS NULL OR trim(title, ' ') IN ('', 'N/A') AS no_title,
       description IS NULL OR trim(description, ' ') IN ('', 'N/A') AS no_description,
       (imdb_rating BETWEEN 0 AND 10) IS NOT TRUE AS no_rating
FROM movie_documents
WHERE no_director OR no_actors OR no_writers OR no_genre OR no_title OR no_description OR no_rating
