-- uses: polled_upserts
SELECT table_name, rewind_minutes, count(*) AS edits,
       count(*) FILTER (modified > coalesce(cursor_at - to_minutes(rewind_minutes), '-infinity')) AS seen,
       count(*) FILTER (modified IS NULL) AS undated
FROM (SELECT *, unnest([0, 1, 60, 1440, 10080, 43200]) AS rewind_minutes FROM polled_upserts)
GROUP BY ALL
