WITH roles AS (
    SELECT person_id, film_work_id, list(role ORDER BY role NULLS FIRST) AS role
    FROM person_film_work WHERE film_work_id IS NOT NULL GROUP BY ALL
)
SELECT id, full_name,
       coalesce((SELECT list({id: film_work_id, role: role} ORDER BY film_work_id)
                 FROM roles WHERE person_id = person.id), []) AS films
FROM person WHERE modified IS NOT NULL
