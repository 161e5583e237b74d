-- uses: genre_documents, documents_due
SELECT * FROM genre_documents WHERE id IN (SELECT id FROM documents_due WHERE index_name = 'genre')
