-- uses: job_board
SELECT service_name AS subject, 'job_' || job_status AS alert_type,
    IF(job_status IN ('failed', 'missed'), 'critical', 'warn') AS severity, job_status, job_last_execution_at,
    job_duration_ms
FROM job_board WHERE job_status IN ('failed', 'missed', 'cancelled', 'stuck')
