-- uses: saved_cursors, changed_rows
SELECT s.*, count(id) AS changed_rows, coalesce(max(modified), old_cursor) AS new_cursor
FROM saved_cursors s LEFT JOIN changed_rows c ON c.state_key = s.state_key
GROUP BY s.state_key, s.index_name, s.source_table, old_cursor
