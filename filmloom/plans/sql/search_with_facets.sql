-- uses: all_hits, movie_genres
SELECT request_id, genre_name, count(*) AS doc_count, avg(usable_rating) AS avg_rating
FROM all_hits JOIN search_requests USING (request_id)
JOIN (SELECT DISTINCT id, usable_rating, genre_name FROM movie_genres) USING (id)
WHERE kind = 'multi_match' AND genre_name IS NOT NULL GROUP BY ALL
