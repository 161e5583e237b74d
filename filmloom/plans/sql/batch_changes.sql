-- uses: union_changed_films
SELECT (n - 1) // 500 + 1 AS batch_no, count(*) AS documents,
       arg_min(modified, n) AS first_modified, arg_min(id, n) AS first_id,
       arg_max(modified, n) AS last_modified, arg_max(id, n) AS last_id
FROM (SELECT *, row_number() OVER (ORDER BY modified, id) AS n FROM union_changed_films)
GROUP BY ALL
