-- uses: week_of_lines, server_error_reasons
SELECT log_id, service_name, endpoint, ts, reason_source, reason
FROM week_of_lines JOIN server_error_reasons USING (log_id)
WHERE NOT is_timeout
QUALIFY row_number() OVER (PARTITION BY service_name, endpoint ORDER BY ts DESC, log_id DESC) <= 5
