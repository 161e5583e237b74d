-- uses: nested_elements
WITH stated AS (
    SELECT id AS film_id, element_id AS person_id, list_name[:-2] AS role, index_name
    FROM nested_elements WHERE index_name = 'movies'
    UNION
    SELECT element_id, id, unnest(role), index_name FROM nested_elements WHERE index_name = 'person'
), one_sided AS (
    SELECT film_id, person_id, role, min(index_name) AS found_in
    FROM stated WHERE role IN ('actor', 'writer') GROUP BY ALL HAVING count(*) = 1
)
SELECT one_sided.*, CASE WHEN id IS NULL THEN 'unknown_film' WHEN modified IS NULL THEN 'undated_film'
                         ELSE 'undated_person' END AS cause
FROM one_sided LEFT JOIN film_work ON id = film_id
