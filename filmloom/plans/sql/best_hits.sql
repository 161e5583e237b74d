-- uses: all_hits
SELECT request_id, kind,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, id))::INTEGER AS hit_rank,
       id, score, count(*) OVER (PARTITION BY request_id) AS total_hits
FROM all_hits JOIN search_requests USING (request_id)
QUALIFY hit_rank <= 10
