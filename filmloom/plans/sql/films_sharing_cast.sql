-- uses: real_credits
WITH casts AS (
    SELECT *, count(*) OVER (PARTITION BY film) AS size FROM (SELECT DISTINCT film, person FROM real_credits)
)
SELECT a.film AS film_a, b.film AS film_b, count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
FROM casts a JOIN casts b ON a.person = b.person AND a.film < b.film
GROUP BY a.film, b.film, a.size, b.size HAVING shared >= 3 AND jaccard >= 0.5
