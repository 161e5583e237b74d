SELECT 'film_work' AS table_name, * FROM film_work
UNION ALL BY NAME SELECT 'person' AS table_name, * FROM person
UNION ALL BY NAME SELECT 'genre' AS table_name, * FROM genre
