-- uses: adaptive_freshness
WITH idle AS (
    SELECT database_name || '.' || table_name AS name, freshness_status = 'dead' AS dead
    FROM adaptive_freshness JOIN table_catalog USING (database_name, table_name)
    WHERE freshness_status != 'fresh'
        AND (last_write_at > TIMESTAMPTZ '2024-01-01 00:00:00+00' OR NOT watch.auto_discovered)
)
SELECT 'idle_sink' AS alert_type, 'data_freshness_summary' AS subject,
    IF(bool_or(dead), 'critical', 'warn') AS severity,
    count(*) FILTER (dead) AS dead_count, count(*) FILTER (NOT dead) AS stale_count,
    coalesce(array_to_string((list(name ORDER BY name) FILTER (dead))[:10], '|'), '') AS dead_tables,
    coalesce(array_to_string((list(name ORDER BY name) FILTER (NOT dead))[:10], '|'), '') AS stale_tables
FROM idle HAVING count(*) > 0
