-- uses: movie_genres
SELECT genre_id, genre_name,
       (row_number() OVER (PARTITION BY genre_id ORDER BY usable_rating DESC, title NULLS LAST, id))::INTEGER
           AS movie_rank,
       id, title, usable_rating AS imdb_rating, director
FROM movie_genres WHERE usable_rating IS NOT NULL QUALIFY movie_rank <= 10
