SELECT state_key, split_part(state_key, '_', 1) AS index_name, source_table, modified AS old_cursor
FROM (VALUES ('movies_index_modified_filmwork', 'film_work'),
             ('movies_index_modified_person', 'person'),
             ('movies_index_modified_genre', 'genre'),
             ('person_index_modified', 'person'),
             ('genre_index_modified', 'genre')) AS known (state_key, source_table)
LEFT JOIN sync_state USING (state_key)
