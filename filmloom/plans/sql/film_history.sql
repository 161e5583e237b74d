WITH events AS (
    SELECT id, NULL AS change_id, NULL AS committed_at,
           {title: title, description: description, rating: rating} AS content
    FROM film_work
    UNION
    SELECT id, change_id, committed_at,
           if(op = 'upsert', {title: title, description: description, rating: rating}, NULL)
    FROM entity_changes WHERE table_name = 'film_work' AND op IN ('upsert', 'delete')
), turns AS (
    SELECT * FROM events
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST)
)
SELECT id, (count(content) OVER in_order)::INTEGER AS version_no,
       content.title, content.description, content.rating,
       committed_at AS valid_from, lead(committed_at) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
QUALIFY content IS NOT NULL
