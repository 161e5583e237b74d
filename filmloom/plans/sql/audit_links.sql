WITH links AS (
    SELECT 'person_film_work' AS table_name, film_work_id, person_id AS target, role,
           person_id IN (SELECT id FROM person) AS known, role IN ('actor', 'writer', 'director') AS listed
    FROM person_film_work
    UNION ALL
    SELECT 'genre_film_work', film_work_id, genre_id, NULL, genre_id IN (SELECT id FROM genre), true
    FROM genre_film_work
), classified AS (
    SELECT table_name, CASE
        WHEN film_work_id IS NULL OR target IS NULL THEN 'null_key'
        WHEN id IS NULL THEN 'unknown_film'
        WHEN NOT known THEN 'unknown_target'
        WHEN modified IS NULL THEN 'undated_film'
        WHEN listed IS NOT TRUE THEN 'other_role'
        WHEN row_number() OVER (PARTITION BY table_name, film_work_id, target, role) = 1 THEN 'ok'
        ELSE 'repeated' END AS status
    FROM links LEFT JOIN film_work ON id = film_work_id
)
SELECT *, count(*) AS link_rows FROM classified GROUP BY ALL
