WITH rates AS (
    SELECT *, collected_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 HOUR AS recent
    FROM service_health WHERE platform = 'service'
        AND collected_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 168 HOUR
)
SELECT service_name AS subject, 'error_rate_spike' AS alert_type, 'critical' AS severity,
    avg(error_rate_pct) FILTER (recent) AS recent_avg, avg(error_rate_pct) FILTER (NOT recent) AS baseline_avg
FROM rates GROUP BY ALL HAVING recent_avg > 5 + 1e-11 AND recent_avg > 2 * baseline_avg + 1e-11
