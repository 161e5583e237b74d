-- uses: comparable_names
WITH spellings AS (
    SELECT name, count(*) AS people FROM comparable_names GROUP BY name
), cuts AS (
    SELECT name, name[:i - 1] AS before, name[i] AS letter, name[i + 1:] AS after
    FROM (SELECT name, unnest(range(1, length(name) + 1)) AS i FROM spellings)
), edited AS (
    SELECT name, before || after AS other FROM cuts
    UNION SELECT name, before || after[1] || letter || after[2:] FROM cuts
    UNION SELECT a.name, b.name FROM cuts a JOIN cuts b USING (before, after)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.people AS people_a, b.people AS people_b
FROM edited e
JOIN spellings a ON a.name = least(e.name, e.other)
JOIN spellings b ON b.name = greatest(e.name, e.other)
WHERE e.name != e.other
