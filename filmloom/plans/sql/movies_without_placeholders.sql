-- uses: movie_documents
SELECT * REPLACE (
    nullif(title, 'N/A') AS title,
    nullif(description, 'N/A') AS description,
    [n FOR n IN director IF n IS DISTINCT FROM 'N/A'] AS director,
    [n FOR n IN actors_names IF n IS DISTINCT FROM 'N/A'] AS actors_names,
    [n FOR n IN writers_names IF n IS DISTINCT FROM 'N/A'] AS writers_names,
    [e FOR e IN genre IF e.name IS DISTINCT FROM 'N/A'] AS genre,
    [e FOR e IN actors IF e.name IS DISTINCT FROM 'N/A'] AS actors,
    [e FOR e IN writers IF e.name IS DISTINCT FROM 'N/A'] AS writers)
FROM movie_documents
