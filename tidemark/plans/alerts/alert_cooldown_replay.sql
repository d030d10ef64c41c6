WITH RECURSIVE candidates AS (
    SELECT 'job_' || job_status AS alert_type, service_name, collected_at
    FROM service_health WHERE platform = 'job' AND job_status IN ('failed', 'missed', 'cancelled', 'stuck')
    UNION ALL
    SELECT 'silent_failure', service_name, collected_at
    FROM service_health WHERE platform = 'service' AND error_log_count >= 3 AND coalesce(error_rate_pct < 5, true)
    UNION ALL
    SELECT 'endpoint_failure', service_name, collected_at
    FROM service_health WHERE platform = 'service' AND len(bad_endpoints) > 0
), emitted AS (
    SELECT alert_type, service_name, min(collected_at) AS fired_at FROM candidates GROUP BY ALL
    UNION ALL
    SELECT alert_type, service_name, min(collected_at)
    FROM emitted JOIN candidates USING (alert_type, service_name)
    WHERE collected_at >= fired_at + INTERVAL 4 HOUR GROUP BY ALL
)
SELECT alert_type, service_name, fired_at, count(*) - 1 AS suppressed
FROM emitted JOIN candidates USING (alert_type, service_name)
WHERE collected_at >= fired_at AND collected_at < fired_at + INTERVAL 4 HOUR
GROUP BY ALL
