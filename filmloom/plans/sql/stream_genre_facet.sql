-- uses: merged_links
SELECT g.name AS genre_name,
       count(DISTINCT f.id) FILTER (NOT merged) AS old_count, count(DISTINCT f.id) FILTER (merged) AS doc_count
FROM (SELECT film_work_id, genre_id, false AS merged FROM genre_film_work
      UNION ALL SELECT film_work_id, genre_id, true FROM merged_links)
JOIN film_work f ON f.id = film_work_id JOIN genre g ON g.id = genre_id
WHERE f.modified IS NOT NULL AND g.name IS NOT NULL GROUP BY ALL
