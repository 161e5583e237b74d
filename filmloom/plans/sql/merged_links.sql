SELECT table_name, film_work_id, person_id, genre_id, role
FROM (
    SELECT 'person_film_work' AS table_name, *, 'insert' AS op FROM person_film_work
    UNION ALL BY NAME
    SELECT 'genre_film_work' AS table_name, *, 'insert' AS op FROM genre_film_work
    UNION ALL BY NAME
    SELECT DISTINCT table_name, change_id, op, film_work_id, person_id, role
    FROM link_changes WHERE table_name = 'person_film_work'
    UNION ALL BY NAME
    SELECT DISTINCT table_name, change_id, op, film_work_id, genre_id
    FROM link_changes WHERE table_name = 'genre_film_work')
WHERE op IN ('insert', 'delete')
QUALIFY bool_and(op = 'insert') OVER (
    PARTITION BY table_name, film_work_id, person_id, genre_id, role
    ORDER BY change_id DESC NULLS LAST)
