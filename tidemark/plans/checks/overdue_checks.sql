-- uses: tracked_segments, latest_results
WITH targets AS (
    SELECT database_name, table_name, variable, ['variable_coverage'] AS periodic, 'variable_freshness' AS daily
    FROM tracked_segments
    UNION ALL
    SELECT database_name, table_name, '', ['volume', 'schema_drift'], 'freshness'
    FROM table_catalog WHERE target_status = 'active'
)
SELECT database_name, table_name, variable, max(run_ts) FILTER (check_type IN periodic) AS last_checked_at,
    max(run_ts) FILTER (check_type = daily) AS last_refreshed_at,
    coalesce(last_checked_at + to_hours(168 * monitor_frequency_weeks) <= TIMESTAMPTZ '2024-01-31 00:00:00+00', true)
        AS check_overdue,
    NOT is_static AND coalesce(last_refreshed_at < TIMESTAMPTZ '2024-01-30 18:30:00+00', true) AS refresh_overdue
FROM targets JOIN table_catalog USING (database_name, table_name)
LEFT JOIN latest_results USING (database_name, table_name, variable)
GROUP BY database_name, table_name, variable, monitor_frequency_weeks, is_static
HAVING check_overdue OR refresh_overdue
