-- uses: person_documents, documents_due
SELECT * FROM person_documents WHERE id IN (SELECT id FROM documents_due WHERE index_name = 'person')
