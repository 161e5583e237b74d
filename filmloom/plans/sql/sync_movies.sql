-- uses: movie_documents, documents_due
SELECT * FROM movie_documents WHERE id IN (SELECT id FROM documents_due WHERE index_name = 'movies')
