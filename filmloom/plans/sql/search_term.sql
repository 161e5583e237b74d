-- uses: sync_backfill
SELECT request_id, d.*
FROM search_requests r JOIN sync_backfill d ON d.index_name = r.index_name
WHERE kind = 'term' AND query_text = CASE field
    WHEN 'id' THEN id WHEN 'title.raw' THEN title
    WHEN 'full_name.raw' THEN full_name WHEN 'name.raw' THEN name END
