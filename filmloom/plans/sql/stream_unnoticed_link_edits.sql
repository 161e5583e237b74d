SELECT DISTINCT change_id, committed_at, table_name, op, film_work_id
FROM link_changes l
WHERE NOT EXISTS (
    FROM entity_changes e
    WHERE e.table_name = 'film_work' AND e.op = 'upsert' AND e.modified IS NOT NULL
      AND e.id = l.film_work_id AND abs(epoch_us(e.committed_at) - epoch_us(l.committed_at)) <= 300000000)
