-- uses: service_health_backfill
SELECT service_name, coalesce(request_count, 0) AS request_count, coalesce(error_count, 0) AS error_count,
    coalesce(error_rate_pct, 0) AS error_rate_pct, p50_latency_ms, p95_latency_ms, p99_latency_ms,
    coalesce(instance_count, 0) AS instance_count
FROM service_registry
LEFT JOIN (FROM service_health_backfill WHERE collected_at = TIMESTAMPTZ '2024-01-31 00:00:00+00') USING (service_name)
WHERE active AND platform = 'service'
