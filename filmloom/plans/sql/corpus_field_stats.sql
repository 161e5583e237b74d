-- uses: postings
SELECT index_name, field, count(DISTINCT (id, element_id)) AS units, sum(tf)::BIGINT AS total_terms,
       count(DISTINCT term) AS distinct_terms, total_terms / units AS avgdl, max(dl) AS max_dl
FROM postings GROUP BY index_name, field
