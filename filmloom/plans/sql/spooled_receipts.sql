-- uses: documents_due
SELECT *, 'spooled' AS outcome, NULL::VARCHAR AS error FROM documents_due
