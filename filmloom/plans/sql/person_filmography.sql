WITH careers AS (
    SELECT person_id, f.id AS film, title, if(rating BETWEEN 0 AND 10, rating, NULL) AS usable,
           list(role) AS roles
    FROM person_film_work JOIN film_work f ON f.id = film_work_id
    WHERE f.modified IS NOT NULL GROUP BY ALL
)
SELECT id, full_name, count(film) AS movies,
       count(*) FILTER (list_contains(roles, 'actor')) AS as_actor,
       count(*) FILTER (list_contains(roles, 'writer')) AS as_writer,
       count(*) FILTER (list_contains(roles, 'director')) AS as_director,
       avg(usable) AS avg_rating,
       first(film ORDER BY usable DESC, film) FILTER (usable IS NOT NULL) AS best_id,
       first(title ORDER BY usable DESC, film) FILTER (usable IS NOT NULL) AS best_title
FROM person LEFT JOIN careers ON person_id = id WHERE modified IS NOT NULL GROUP BY ALL
