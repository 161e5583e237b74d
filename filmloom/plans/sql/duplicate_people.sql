-- uses: comparable_names, name_variants
WITH RECURSIVE credited AS (
    SELECT DISTINCT film_work_id, id, name FROM comparable_names JOIN person_film_work ON person_id = id
    WHERE film_work_id IN (SELECT id FROM film_work)
), alike AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM credited a JOIN credited b ON a.film_work_id = b.film_work_id AND a.id != b.id
    LEFT JOIN name_variants ON name_a = least(a.name, b.name) AND name_b = greatest(a.name, b.name)
    WHERE a.name = b.name OR name_a IS NOT NULL
), chained (id, other) AS (
    SELECT * FROM alike
    UNION SELECT chained.id, alike.other FROM chained JOIN alike ON alike.id = chained.other
)
SELECT id, min(other) AS canonical_id, count(*) AS group_size FROM chained GROUP BY id
