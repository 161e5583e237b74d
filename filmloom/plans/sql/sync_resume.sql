-- uses: sync_backfill, documents_due
SELECT * FROM sync_backfill SEMI JOIN documents_due USING (index_name, id)
