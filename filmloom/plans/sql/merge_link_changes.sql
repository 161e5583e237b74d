-- uses: merged_links
SELECT *, count(*) AS copies FROM merged_links GROUP BY ALL
