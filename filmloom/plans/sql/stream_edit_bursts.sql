WITH gaps AS (
    SELECT *, epoch_us(committed_at) - lag(epoch_us(committed_at))
        OVER (PARTITION BY table_name, id ORDER BY committed_at) AS gap
    FROM (SELECT DISTINCT table_name, id, change_id, committed_at FROM entity_changes)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY table_name, id ORDER BY committed_at) AS burst
    FROM gaps
)
SELECT table_name, id, min(committed_at) AS first_at, max(committed_at) AS last_at,
       count(*) AS changes, max(change_id) AS last_change_id
FROM numbered GROUP BY table_name, id, burst
