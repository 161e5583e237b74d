-- uses: changed_rows, union_changed_films
SELECT 'movies' AS index_name, id FROM union_changed_films
UNION ALL SELECT index_name, id FROM changed_rows WHERE index_name != 'movies'
