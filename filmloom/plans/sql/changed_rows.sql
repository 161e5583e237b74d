-- uses: saved_cursors, source_rows
SELECT state_key, index_name, source_table, id, modified
FROM saved_cursors JOIN source_rows ON table_name = source_table
WHERE modified > coalesce(old_cursor, '-infinity')
