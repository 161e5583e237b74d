-- uses: text_values
SELECT index_name, field, count(value) AS checked,
       count(*) FILTER (contains(value, 'N/A')) AS containing,
       count(*) FILTER (value = 'N/A') AS exactly,
       count(DISTINCT id) FILTER (contains(value, 'N/A')) AS documents
FROM (SELECT index_name, unnest(fields) AS field FROM (VALUES
    ('movies', ['title', 'description', 'director', 'actors_names', 'writers_names',
                'genre.name', 'actors.name', 'writers.name']),
    ('person', ['full_name', 'films.role']),
    ('genre', ['name'])) AS declared (index_name, fields))
LEFT JOIN text_values USING (index_name, field) GROUP BY ALL
