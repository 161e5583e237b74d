SELECT table_name, to_timestamp(floor(epoch_us(committed_at) / 3.6e9) * 3600) AS hour_start,
       count(*) AS changes, count(*) FILTER (op = 'delete') AS deletes,
       count(*) FILTER (op = 'upsert' AND modified IS NULL) AS undated,
       count(*) FILTER (op = 'upsert' AND lag > 60000000) AS late,
       max(lag) FILTER (op = 'upsert') AS max_lag_micros
FROM (SELECT DISTINCT *, epoch_us(committed_at) - epoch_us(modified) AS lag FROM entity_changes)
GROUP BY ALL
