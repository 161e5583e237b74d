-- uses: checked_messages
SELECT index_name, doc_id AS id, seq_no, unnest(from_json(parsed, '{
    "imdb_rating": "DOUBLE", "genre": [{"id": "VARCHAR", "name": "VARCHAR"}],
    "title": "VARCHAR", "description": "VARCHAR",
    "director": ["VARCHAR"], "actors_names": ["VARCHAR"], "writers_names": ["VARCHAR"],
    "actors": [{"id": "VARCHAR", "name": "VARCHAR"}], "writers": [{"id": "VARCHAR", "name": "VARCHAR"}],
    "full_name": "VARCHAR", "films": [{"id": "VARCHAR", "role": ["VARCHAR"]}], "name": "VARCHAR"}'))
FROM (SELECT * FROM checked_messages WHERE verdict = 'ok'
      QUALIFY seq_no = max(seq_no) OVER (PARTITION BY index_name, doc_id))
