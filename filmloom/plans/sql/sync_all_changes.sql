-- uses: all_documents, all_documents_after_changes
SELECT index_name, id, n.* EXCLUDE (index_name, id, films),
       CASE WHEN o.id IS NULL THEN 'create' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS action
FROM all_documents o FULL JOIN all_documents_after_changes n USING (index_name, id)
WHERE o IS DISTINCT FROM n
