SELECT service_name, collected_at, quantile_cont(job_duration_ms::DOUBLE, 0.95) OVER recent AS recent_p95_ms,
    quantile_cont(job_duration_ms::DOUBLE, 0.95) OVER baseline AS baseline_p95_ms
FROM service_health WHERE platform = 'job'
WINDOW history AS (PARTITION BY service_name ORDER BY epoch_us(collected_at)),
    recent AS (history RANGE BETWEEN 14400000000 PRECEDING AND CURRENT ROW),
    baseline AS (history RANGE BETWEEN 1209600000000 PRECEDING AND 14400000001 PRECEDING)
QUALIFY recent_p95_ms > 60000 AND recent_p95_ms > 1.5 * baseline_p95_ms
