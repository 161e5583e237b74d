WITH credits AS (
    SELECT DISTINCT l.film_work_id, l.role, p.id, p.full_name AS name
    FROM person_film_work l JOIN person p ON p.id = l.person_id
), people AS (
    SELECT film_work_id,
           list(name ORDER BY id) FILTER (role = 'director') AS director,
           list(name ORDER BY id) FILTER (role = 'actor') AS actors_names,
           list(name ORDER BY id) FILTER (role = 'writer') AS writers_names,
           list({id: id, name: name} ORDER BY id) FILTER (role = 'actor') AS actors,
           list({id: id, name: name} ORDER BY id) FILTER (role = 'writer') AS writers
    FROM credits GROUP BY film_work_id
), genres AS (
    SELECT film_work_id, list({id: id, name: name} ORDER BY id) AS entries
    FROM (SELECT DISTINCT * FROM genre_film_work) JOIN genre ON id = genre_id
    GROUP BY film_work_id
)
SELECT f.id, rating AS imdb_rating, coalesce(entries, []) AS genre, title, description,
       coalesce(director, []) AS director,
       coalesce(actors_names, []) AS actors_names, coalesce(writers_names, []) AS writers_names,
       coalesce(actors, []) AS actors, coalesce(writers, []) AS writers
FROM film_work f
LEFT JOIN people ON people.film_work_id = f.id
LEFT JOIN genres ON genres.film_work_id = f.id
WHERE modified IS NOT NULL
