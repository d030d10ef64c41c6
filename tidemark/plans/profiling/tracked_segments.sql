-- The active segment targets with their table's settings.
SELECT * EXCLUDE (status)
FROM (
    SELECT database_name, table_name, unnest(segment_targets, recursive := true), event_date_column AS date_column,
        expected_cadence_weeks, monitor_frequency_weeks
    FROM table_catalog
)
WHERE status = 'active'
