SELECT execution_name, job_name,
    row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC, execution_name DESC)::INTEGER AS rank_no,
    started_at, completion_time AS completed_at,
    CASE WHEN completion_time IS NULL THEN 'running' WHEN failed_count > 0 THEN 'failed' ELSE 'succeeded' END AS status
FROM (SELECT DISTINCT *, coalesce(start_time, create_time) AS started_at FROM job_executions)
WHERE started_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 48 HOUR
QUALIFY rank_no <= 200
