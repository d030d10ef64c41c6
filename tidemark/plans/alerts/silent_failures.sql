-- uses: latest_snapshots
SELECT service_name AS subject, 'silent_failure' AS alert_type, 'warn' AS severity, error_log_count, error_rate_pct
FROM latest_snapshots WHERE platform = 'service' AND error_log_count >= 3
    AND (error_rate_pct IS NULL OR error_rate_pct < 5)
