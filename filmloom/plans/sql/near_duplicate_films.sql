WITH texts AS (
    SELECT id, [lower(word) FOR word IN regexp_extract_all(description,
        '(?:\pL\pM*(?:[''’.]\pL\pM*)+|\p{Nd}\pM*(?:[''’.,;]\p{Nd}\pM*)+|[\pL\p{Nd}_]\pM*)+')] AS words
    FROM film_work
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, unnest(list_zip(words[:-3], words[2:-2], words[3:])) AS run
          FROM texts WHERE len(words) >= 10)
)
SELECT a.id AS film_a, b.id AS film_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM runs a JOIN runs b ON a.run = b.run AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
