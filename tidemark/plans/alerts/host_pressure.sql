WITH means AS (
    SELECT service_name, avg(cpu_pct) AS cpu_pct, avg(memory_pct) AS memory_pct, avg(disk_pct) AS disk_pct
    FROM service_health WHERE platform = 'host'
        AND collected_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT service_name AS subject, 'host_pressure' AS alert_type, IF(memory_pct > 90, 'critical', 'warn') AS severity,
    cpu_pct, memory_pct, disk_pct
FROM means WHERE cpu_pct > 85 OR memory_pct > 90 OR disk_pct > 85
