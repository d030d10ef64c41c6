WITH durations AS (
    SELECT *, collected_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 4 HOUR AS recent
    FROM service_health WHERE platform = 'job'
        AND collected_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 336 HOUR
)
SELECT service_name AS subject, 'job_duration_drift' AS alert_type, 'warn' AS severity,
    quantile_cont(job_duration_ms::DOUBLE, 0.95) FILTER (recent) AS recent_p95_ms,
    quantile_cont(job_duration_ms::DOUBLE, 0.95) FILTER (NOT recent) AS baseline_p95_ms
FROM durations GROUP BY ALL HAVING recent_p95_ms > 60000 AND recent_p95_ms > 1.5 * baseline_p95_ms
