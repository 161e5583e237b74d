SELECT DISTINCT film_work_id AS film, person_id AS person, role
FROM person_film_work
WHERE film_work_id IN (SELECT id FROM film_work)
  AND person_id IN (SELECT id FROM person WHERE full_name IS DISTINCT FROM 'N/A')
