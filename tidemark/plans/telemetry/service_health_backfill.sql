WITH points AS (
    SELECT *, to_timestamp(3600 * (epoch_us(ts) // 3600000000 + unnest([0, 1, 2]))) AS collected_at
    FROM (SELECT DISTINCT * FROM metric_points WHERE metric_value IS NOT NULL)
), series AS (
    SELECT resource_name AS service_name, collected_at, series_id,
        sum(metric_value) FILTER (metric = 'request_count') AS requests,
        sum(metric_value) FILTER (metric = 'request_count' AND response_class = '5xx') AS errors,
        quantile_cont(metric_value, [0.5, 0.95, 0.99]) FILTER (metric = 'request_latency_ms') AS latency,
        avg(metric_value) FILTER (metric = 'instance_count') AS instances
    FROM points WHERE ts BETWEEN collected_at - INTERVAL 65 MINUTE AND collected_at GROUP BY ALL
)
SELECT service_name, collected_at, coalesce(sum(requests), 0)::BIGINT AS request_count,
    coalesce(sum(errors), 0)::BIGINT AS error_count,
    IF(request_count = 0, 0, 100 * error_count / request_count) AS error_rate_pct,
    avg(latency[1]) AS p50_latency_ms, avg(latency[2]) AS p95_latency_ms, avg(latency[3]) AS p99_latency_ms,
    floor(coalesce(sum(instances), 0) + 1e-9)::INTEGER AS instance_count
FROM series SEMI JOIN (FROM service_registry WHERE active AND platform = 'service') USING (service_name)
GROUP BY service_name, collected_at
