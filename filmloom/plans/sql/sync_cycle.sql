-- uses: polled_documents
SELECT * EXCLUDE (films) FROM polled_documents
