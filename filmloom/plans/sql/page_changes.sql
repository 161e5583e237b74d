-- uses: changed_rows
SELECT source_table, id, modified,
       (row_number() OVER oldest_first - 1) // 100 + 1 AS page_no,
       ((row_number() OVER oldest_first - 1) % 100 + 1)::INTEGER AS page_row
FROM changed_rows WHERE index_name = 'movies' AND source_table != 'film_work'
WINDOW oldest_first AS (PARTITION BY source_table ORDER BY modified, id)
