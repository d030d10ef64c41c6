-- uses: listed_items
WITH machines AS (
    SELECT item ->> 'instance_id' AS id, item ->> 'state' AS state, item ->> '$.tags.Name' AS name
    FROM listed_items
    WHERE kind = 'instance_listing'
        AND fetched_at = (SELECT max(fetched_at) FROM api_responses WHERE kind = 'instance_listing')
), hosts AS (
    SELECT service_name, coalesce(nullif(instance_id, ''),
        (SELECT min(id) FROM machines WHERE name = service_name AND state IN ('running', 'stopped'))) AS instance_id
    FROM service_registry WHERE active AND platform = 'host'
), points AS (
    SELECT DISTINCT * FROM metric_points
    WHERE ts BETWEEN TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 65 MINUTE AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
)
SELECT service_name, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS collected_at, instance_id,
    (SELECT min(state) FROM machines WHERE id = instance_id) AS instance_state,
    avg(metric_value) FILTER (metric = 'cpu_pct') AS cpu_pct,
    avg(metric_value) FILTER (metric = 'memory_pct') AS memory_pct,
    avg(metric_value) FILTER (metric = 'disk_pct') AS disk_pct
FROM hosts LEFT JOIN points ON resource_name = instance_id
WHERE instance_id IS NOT NULL
GROUP BY service_name, instance_id
