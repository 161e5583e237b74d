-- uses: postings, postings_after_changes
SELECT id, field, element_id, term, coalesce(o.tf, 0) AS old_tf, coalesce(n.tf, 0) AS new_tf
FROM postings o FULL JOIN postings_after_changes n USING (index_name, id, field, element_id, term)
WHERE index_name = 'movies' AND old_tf != new_tf
