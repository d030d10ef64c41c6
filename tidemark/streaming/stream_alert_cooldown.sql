-- uses: alert_cooldown_replay
SELECT alert_type, service_name, fired_at,
    IF(alert_type IN ('job_failed', 'job_missed'), 'critical', 'warn') AS severity
FROM alert_cooldown_replay
