-- uses: movie_documents
SELECT id, title, director, if(imdb_rating BETWEEN 0 AND 10, imdb_rating, NULL) AS usable_rating,
       unnest(genre).id AS genre_id, unnest(genre).name AS genre_name
FROM movie_documents
