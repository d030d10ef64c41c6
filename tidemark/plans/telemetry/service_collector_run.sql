-- uses: service_metrics, log_signals, current_job_status, missed_schedules
SELECT service_name, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS collected_at, platform, region,
    request_count, error_count, error_rate_pct, p50_latency_ms, p95_latency_ms, p99_latency_ms, instance_count,
    error_log_count, bad_paths,
    IF(service_name IN (SELECT service_name FROM missed_schedules WHERE missed), 'missed', job_status) AS job_status,
    job_exit_code, job_duration_ms, job_last_execution_at
FROM service_registry LEFT JOIN service_metrics USING (service_name) LEFT JOIN log_signals USING (service_name)
LEFT JOIN current_job_status USING (service_name)
WHERE active AND platform IN ('service', 'job')
