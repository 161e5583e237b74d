-- uses: changed_rows
-- The films that did not change themselves, beside each changed person or genre they link to.
SELECT DISTINCT source_table, id, film_work_id
FROM (SELECT 'person' AS source_table, person_id AS id, film_work_id FROM person_film_work
      UNION ALL SELECT 'genre', genre_id, film_work_id FROM genre_film_work)
JOIN changed_rows USING (source_table, id)
WHERE index_name = 'movies' AND film_work_id IN (
    SELECT id FROM film_work WHERE modified IS NOT NULL
    EXCEPT SELECT id FROM changed_rows WHERE source_table = 'film_work')
