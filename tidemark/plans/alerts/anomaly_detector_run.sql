-- uses: error_rate_spike, job_duration_drift, host_pressure, job_problems, silent_failures, endpoint_failures
-- uses: idle_sinks, api_degradation
-- omits: message
SELECT alert_type, subject, severity
FROM (
    SELECT alert_type, subject, severity FROM error_rate_spike
    UNION ALL SELECT alert_type, subject, severity FROM job_duration_drift
    UNION ALL SELECT alert_type, subject, severity FROM host_pressure
    UNION ALL SELECT alert_type, subject, severity FROM job_problems
    UNION ALL SELECT alert_type, subject, severity FROM silent_failures
    UNION ALL SELECT alert_type, subject, severity FROM endpoint_failures
    UNION ALL SELECT alert_type, subject, severity FROM idle_sinks
    UNION ALL SELECT alert_type, subject, severity FROM api_degradation
) ANTI JOIN (
    SELECT alert_type, coalesce(service_name, provider) AS subject
    FROM alert_queue WHERE fired_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 4 HOUR
) USING (alert_type, subject)
