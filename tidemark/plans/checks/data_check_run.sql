-- uses: tracked_segments, segment_coverage, segment_freshness_verdict, incident_lifecycle
-- omits: observed
WITH all_active AS (
    SELECT * REPLACE ('active' AS target_status) FROM table_catalog
), table_verdicts AS (
    WITH table_catalog AS (FROM all_active)
    SELECT database_name, table_name, '' AS variable, 'freshness' AS check_type, status FROM (${table_freshness})
    UNION ALL SELECT database_name, table_name, '', 'volume', status FROM (${volume_drop})
    UNION ALL SELECT database_name, table_name, '', 'schema_drift', status FROM (${schema_drift})
), verdicts AS (
    FROM table_verdicts
    UNION ALL SELECT database_name, table_name, variable, 'variable_coverage', status FROM segment_coverage
    UNION ALL SELECT database_name, table_name, variable, 'variable_freshness', status FROM segment_freshness_verdict
), today AS (
    SELECT DISTINCT database_name, table_name, coalesce(variable, '') AS variable, check_type, true AS done
    FROM check_results WHERE run_ts >= TIMESTAMPTZ '2024-01-30 18:30:00+00'
)
SELECT database_name, table_name, variable, check_type, status,
    CASE WHEN status != 'ok' THEN IF(opened_at IS NULL, 'opened', 'kept')
         WHEN opened_at IS NOT NULL THEN 'resolved' ELSE 'none' END AS incident_action
FROM verdicts JOIN table_catalog USING (database_name, table_name)
LEFT JOIN today USING (database_name, table_name, variable, check_type)
LEFT JOIN (FROM incident_lifecycle WHERE resolved_at IS NULL) USING (database_name, table_name, variable, check_type)
WHERE IF(next_due_at > TIMESTAMPTZ '2024-01-31 00:00:00+00',
    NOT is_static AND done IS NULL
        AND (check_type = 'variable_freshness' OR check_type = 'freshness' AND target_status = 'active'),
    target_status = 'active' OR list_contains([s.status FOR s IN segment_targets], 'active'))
