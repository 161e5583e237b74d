-- uses: real_credits
SELECT d.person AS director_id, a.person AS actor_id, count(*) AS films,
       avg(rating) FILTER (rating BETWEEN 0 AND 10) AS avg_rating
FROM real_credits d JOIN real_credits a USING (film) JOIN film_work ON id = film
WHERE d.role = 'director' AND a.role = 'actor' AND d.person != a.person
GROUP BY ALL HAVING films >= 2
