-- uses: merge_entity_changes, merged_links
-- The five catalogue tables after both change logs.
WITH film_work AS (
    SELECT id, title, description, rating, modified
    FROM merge_entity_changes WHERE table_name = 'film_work'
), person AS (
    SELECT id, full_name, modified FROM merge_entity_changes WHERE table_name = 'person'
), genre AS (
    SELECT id, name, modified FROM merge_entity_changes WHERE table_name = 'genre'
), person_film_work AS (
    SELECT film_work_id, person_id, role FROM merged_links WHERE table_name = 'person_film_work'
), genre_film_work AS (
    SELECT film_work_id, genre_id FROM merged_links WHERE table_name = 'genre_film_work'
)
