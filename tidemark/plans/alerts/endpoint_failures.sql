SELECT service_name AS subject, 'endpoint_failure' AS alert_type, 'warn' AS severity, collected_at,
    bad_endpoints[1].path AS path, bad_endpoints[1].requests AS requests, bad_endpoints[1].errors AS errors,
    (len(bad_endpoints) - 1)::INTEGER AS other_endpoints, collected_at < last_seen AS recovered
FROM (SELECT *, max(collected_at) OVER (PARTITION BY service_name) last_seen FROM service_health
    WHERE platform = 'service')
WHERE len(bad_endpoints) > 0
QUALIFY row_number() OVER (PARTITION BY service_name ORDER BY collected_at DESC) = 1
