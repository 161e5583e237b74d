-- uses: scored_postings
WITH described AS (
    SELECT id, term, tf, idf, score FROM scored_postings WHERE field = 'description'
), telling AS (
    SELECT request_id, id AS example, term
    FROM search_requests JOIN described ON id = query_text
    WHERE kind = 'term' AND index_name = 'movies' AND field = 'id'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY round(tf * idf, 6) DESC, term) <= 25
), hits AS (
    SELECT request_id, id, sum(score) AS score
    FROM telling JOIN described USING (term) WHERE id != example GROUP BY ALL
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id))::INTEGER AS hit_rank,
       id, score, count(*) OVER (PARTITION BY request_id) AS total_hits
FROM hits QUALIFY hit_rank <= 10
