-- uses: latest_snapshots
SELECT service_name, region, job_status, job_duration_ms, job_last_execution_at, collected_at
FROM latest_snapshots SEMI JOIN (FROM service_registry WHERE active) USING (service_name)
WHERE platform = 'job'
