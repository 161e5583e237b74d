-- uses: upserted_rows
-- The three entity tables after the log's dated upserts.
WITH film_work AS (
    SELECT id, title, description, rating, modified FROM upserted_rows WHERE table_name = 'film_work'
), person AS (
    SELECT id, full_name, modified FROM upserted_rows WHERE table_name = 'person'
), genre AS (
    SELECT id, name, modified FROM upserted_rows WHERE table_name = 'genre'
)
