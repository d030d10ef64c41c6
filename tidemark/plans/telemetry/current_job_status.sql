-- uses: job_duration_baseline
WITH newest AS (
    SELECT *, job_name AS service_name, coalesce(start_time, create_time) AS started,
        (epoch_us(coalesce(completion_time, TIMESTAMPTZ '2024-01-31 00:00:00+00')) - epoch_us(started)) // 1000 AS ms
    FROM job_executions
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY create_time DESC, execution_name DESC) = 1
)
SELECT service_name,
    CASE WHEN started IS NULL THEN NULL
         WHEN completion_time IS NULL THEN IF(ms > 900000 AND ms > 3 * coalesce(baseline_ms, 0), 'stuck', 'running')
         WHEN cancelled_count > 0 THEN 'cancelled' WHEN failed_count > 0 THEN 'failed'
             ELSE 'succeeded' END AS job_status,
    CASE WHEN completion_time IS NOT NULL THEN IF(job_status = 'succeeded', 0, 1) END AS job_exit_code,
    IF(completion_time IS NULL AND ms < 0, 0, ms) AS job_duration_ms,
    coalesce(completion_time, started) AS job_last_execution_at, baseline_ms
FROM service_registry LEFT JOIN newest USING (service_name) LEFT JOIN job_duration_baseline USING (service_name)
WHERE active AND platform = 'job'
