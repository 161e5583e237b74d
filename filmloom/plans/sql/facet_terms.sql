-- uses: movie_genres
SELECT (row_number() OVER (ORDER BY doc_count DESC, genre_name))::INTEGER AS bucket_rank, *
FROM (SELECT genre_name, count(DISTINCT id) AS doc_count
      FROM movie_genres WHERE genre_name IS NOT NULL GROUP BY ALL)
QUALIFY bucket_rank <= 100
