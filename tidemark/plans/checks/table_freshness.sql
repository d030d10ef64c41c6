-- uses: mirror_values
WITH newest AS (
    SELECT database_name, table_name, max(synced_at) AS last_sync, max(event_time) AS newest_event
    FROM mirror_values WHERE is_live GROUP BY ALL
), aged AS (
    SELECT *, coalesce(storage_modified_at, last_sync) AS last_write,
        greatest(coalesce(nullif(expected_cadence_weeks, 0), monitor_frequency_weeks) * 604800, 259200) AS allowed,
        epoch(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch(last_write) AS write_age,
        epoch(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch(newest_event) AS event_age
    FROM table_catalog LEFT JOIN warehouse_tables USING (database_name, table_name)
    LEFT JOIN newest USING (database_name, table_name)
    WHERE target_status = 'active'
)
SELECT database_name, table_name, IF(storage_modified_at IS NULL, 'max_col', 'system_parts') AS mechanism, last_write,
    IF(is_static, NULL, newest_event) AS last_event,
    CASE WHEN is_static THEN 'static' WHEN write_age <= allowed THEN 'fresh'
         WHEN write_age <= 3 * allowed THEN 'stale' ELSE 'dead' END AS sync_status,
    CASE WHEN is_static OR event_date_column IS NULL THEN NULL
         WHEN event_age IS NULL OR event_age > 365 * 86400 THEN 'inactive' WHEN event_age <= allowed THEN 'fresh'
         WHEN event_age <= 3 * allowed THEN 'stale' ELSE 'dead' END AS data_status,
    CASE WHEN sync_status = 'dead' OR data_status = 'dead' THEN 'fail'
         WHEN sync_status = 'stale' OR data_status = 'stale' THEN 'warn' ELSE 'ok' END AS status
FROM aged
