-- uses: tracked_segments, segment_freshness, segment_freshness_verdict, entity_like_names
WITH segments AS (
    SELECT database_name, table_name, variable,
        CASE WHEN variable IN (FROM entity_like_names) THEN 'entity_like'
             WHEN contains(lower(variable), 'categor') THEN 'category'
             WHEN date_column IS NULL THEN 'no_date'
             WHEN date_column NOT IN (SELECT column_name FROM (DESCRIBE mirror_rows)) THEN 'error' END AS unjudged
    FROM tracked_segments
), counted AS (
    SELECT database_name, table_name, variable, unjudged,
        count(*) FILTER (verdict = 'inactive' AND coalesce(unjudged, 'error') = 'error') AS inactive_count,
        count(*) FILTER (verdict = 'in_batch' AND unjudged IS NULL) AS in_batch_count
    FROM segments LEFT JOIN segment_freshness USING (database_name, table_name, variable)
    GROUP BY ALL
)
SELECT database_name, table_name, variable, status,
    coalesce(unjudged, CASE WHEN active_count = 0 THEN IF(inactive_count = 0, 'no_values', 'dormant')
                            WHEN stale_count + dead_count = active_count THEN 'table_stopped'
                            WHEN stale_count + dead_count = 0 THEN 'none_late' ELSE 'late' END) AS reason,
    active_count, inactive_count, in_batch_count, stale_count + dead_count AS late_count,
    100 * late_count / nullif(active_count, 0) AS affected_pct
FROM segment_freshness_verdict JOIN counted USING (database_name, table_name, variable)
