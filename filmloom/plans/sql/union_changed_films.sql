-- uses: changed_rows, change_causes
SELECT * FROM (
    SELECT id, modified,
           id IN (SELECT id FROM changed_rows WHERE source_table = 'film_work') AS direct,
           id IN (SELECT film_work_id FROM change_causes WHERE source_table = 'person') AS via_person,
           id IN (SELECT film_work_id FROM change_causes WHERE source_table = 'genre') AS via_genre
    FROM film_work)
WHERE direct OR via_person OR via_genre
