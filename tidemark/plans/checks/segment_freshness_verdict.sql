-- uses: tracked_segments, segment_freshness, entity_like_names
WITH segments AS (
    SELECT *, variable NOT IN (FROM entity_like_names) AND NOT contains(lower(variable), 'categor') AS checked,
        date_column NOT IN (SELECT column_name FROM (DESCRIBE mirror_rows)) AS unreadable
    FROM tracked_segments
)
SELECT database_name, table_name, variable, count(*) FILTER (checked AND verdict != 'inactive') AS active_count,
    count(*) FILTER (checked AND verdict = 'stale') AS stale_count,
    count(*) FILTER (checked AND verdict = 'dead') dead_count,
    coalesce(array_to_string(list_sort(list(segment_value) FILTER (checked AND verdict = 'stale'))[:50], '|'), '')
        AS stale_values,
    coalesce(array_to_string(list_sort(list(segment_value) FILTER (checked AND verdict = 'dead'))[:50], '|'), '')
        AS dead_values,
    CASE WHEN checked AND unreadable THEN 'warn' WHEN stale_count + dead_count IN (0, active_count) THEN 'ok'
         WHEN 2 * (stale_count + dead_count) >= active_count THEN 'fail'
         WHEN dead_count > 0 AND 5 * (stale_count + dead_count) >= active_count THEN 'fail' ELSE 'warn' END AS status
FROM segments LEFT JOIN segment_freshness USING (database_name, table_name, variable)
GROUP BY database_name, table_name, variable, checked, unreadable
