-- uses: best_hits, all_documents
SELECT r.request_id, r.kind, coalesce(hit_rank, 0) AS hit_rank, h.id, score,
       coalesce(total_hits, 0) AS total_hits, coalesce(title, full_name, name) AS display_name, imdb_rating
FROM search_requests r
LEFT JOIN best_hits h ON h.request_id = r.request_id
LEFT JOIN all_documents d ON d.id = h.id
    AND d.index_name = if(r.kind IN ('match', 'must', 'nested'), r.index_name, 'movies')
WHERE r.kind IN ('match', 'multi_match', 'fuzzy', 'query_string', 'must', 'nested')
