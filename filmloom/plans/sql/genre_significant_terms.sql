-- uses: postings, movie_genres
WITH described AS (
    SELECT id, term, count(*) OVER (PARTITION BY term) AS df, count(DISTINCT id) OVER () AS movies
    FROM postings WHERE field = 'description'
), shares AS (
    SELECT genre_id, term, df, count(*) AS genre_df, genre_df / size AS p, df / movies AS q
    FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY genre_id) AS size
          FROM described JOIN movie_genres USING (id))
    GROUP BY genre_id, term, df, size, movies
)
SELECT genre_id,
       (row_number() OVER (PARTITION BY genre_id ORDER BY round((p - q) * p / q, 6) DESC, term))::INTEGER
           AS term_rank,
       term, genre_df, df, (p - q) * p / q AS score
FROM shares WHERE genre_df >= 3 AND p > q QUALIFY term_rank <= 10
