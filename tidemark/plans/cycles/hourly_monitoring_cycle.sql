-- uses: service_collector_run, host_collector_run
WITH enlarged AS (
    FROM service_health
    UNION ALL BY NAME
    SELECT service_name, collected_at, platform, region, error_rate_pct::DECIMAL(6, 3) AS error_rate_pct,
        error_log_count,
        job_status, job_duration_ms,
        [{path: p, requests: 0::BIGINT, errors: 0::BIGINT, error_rate_pct: 0::DOUBLE}
         FOR p IN string_split(nullif(bad_paths, ''), '|')] AS bad_endpoints
    FROM service_collector_run
    UNION ALL BY NAME
    SELECT service_name, collected_at, 'host' AS platform, COLUMNS('_pct$')::DECIMAL(6, 3) FROM host_collector_run
), raised AS (
    WITH service_health AS (FROM enlarged) FROM (${anomaly_detector_run})
)
SELECT alert_type, severity, count(*) FILTER (is_new) AS new_alerts, count(*) AS sent_alerts
FROM (
    SELECT alert_type, severity, true AS is_new FROM raised
    UNION ALL
    SELECT alert_type, severity, false
    FROM alert_queue WHERE acknowledged_at IS NULL AND fired_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 HOUR
)
GROUP BY ALL
