WITH named AS (
    SELECT 'movies' AS index_name, id, title AS raw_value, modified FROM film_work
    UNION ALL SELECT 'person', id, full_name, modified FROM person
    UNION ALL SELECT 'genre', id, name, modified FROM genre
)
SELECT index_name, id, raw_value,
       row_number() OVER (PARTITION BY index_name ORDER BY raw_value NULLS LAST, id) AS sort_position,
       count(raw_value) OVER (PARTITION BY index_name, raw_value) AS same_value
FROM named WHERE modified IS NOT NULL
