WITH snapshots AS (
    SELECT *, collected_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AS recent
    FROM service_health SEMI JOIN (FROM service_registry WHERE active) USING (service_name) WHERE platform = 'service'
)
SELECT service_name, last(region ORDER BY collected_at) AS region,
    last(instance_count ORDER BY collected_at) AS instance_count, max(collected_at) AS collected_at,
    coalesce(sum(request_count) FILTER (recent), 0)::BIGINT AS request_count,
    coalesce(sum(error_count) FILTER (recent), 0)::BIGINT AS error_count,
    coalesce(100 * sum(error_count) FILTER (recent) / nullif(sum(request_count) FILTER (recent), 0), 0)
        AS error_rate_pct,
    max(p95_latency_ms) FILTER (recent) AS p95_latency_ms,
    coalesce(sum(error_log_count) FILTER (recent), 0)::BIGINT AS error_log_count,
    count(*) FILTER (recent AND len(bad_endpoints) > 0) > 0 AS had_bad_endpoint
FROM snapshots GROUP BY service_name
