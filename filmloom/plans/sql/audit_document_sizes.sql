-- uses: all_documents
SELECT index_name, if(entries = 0, 0, 10 ** floor(log10(greatest(entries, 1))))::BIGINT AS at_least,
       count(*) AS documents, max(entries) AS most_entries,
       first(id ORDER BY entries DESC, id) AS largest_id
FROM (SELECT *, coalesce(len(genre) + len(actors) + len(writers), film_count, 0) AS entries
      FROM all_documents)
GROUP BY ALL
