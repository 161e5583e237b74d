-- uses: all_documents
SELECT * EXCLUDE (films) FROM all_documents
