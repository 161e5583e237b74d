-- uses: bulk_load, movie_documents
WITH batch AS (
    SELECT * EXCLUDE (index_name, seq_no, full_name, films, name)
    FROM bulk_load WHERE index_name = 'movies'
)
SELECT *, if(id IN (SELECT id FROM movie_documents), 'replaced', 'inserted') AS outcome FROM batch
UNION ALL
SELECT *, 'kept' FROM movie_documents ANTI JOIN batch USING (id)
