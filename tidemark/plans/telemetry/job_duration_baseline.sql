SELECT service_name, quantile_cont(job_duration_ms::DOUBLE, 0.95) AS baseline_ms
FROM service_health
WHERE platform = 'job' AND job_status NOT IN ('running', 'stuck') AND job_duration_ms IS NOT NULL
    AND collected_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 336 HOUR
GROUP BY ALL
