-- uses: latest_snapshots, cost_rows
SELECT (SELECT count(*) FROM service_registry WHERE active AND platform = 'service') AS active_services,
    (SELECT count(*) FROM service_registry WHERE active AND platform = 'job') AS active_jobs,
    (SELECT count(*) FROM latest_snapshots
     WHERE platform = 'job' AND job_status IN ('failed', 'missed', 'cancelled', 'stuck')) AS jobs_failing,
    (SELECT count(*) FROM alert_queue WHERE acknowledged_at IS NULL) AS open_alerts,
    (SELECT count(*) FROM alert_queue WHERE acknowledged_at IS NULL AND severity = 'critical') AS critical_alerts,
    (SELECT coalesce(sum(cost_usd), 0) FROM cost_rows WHERE period_start >= '2024-01-24') AS weekly_spend_usd,
    (SELECT max(collected_at) FROM service_health) AS last_collection
