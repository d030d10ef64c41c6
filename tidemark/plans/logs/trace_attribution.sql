-- uses: week_of_lines
SELECT service_name, trace,
    first(endpoint ORDER BY ts, log_id) FILTER (line_type = 'request') AS endpoint,
    count(*) FILTER (line_type = 'app_error') AS error_lines,
    last(log_id ORDER BY ts, log_id) FILTER (line_type = 'app_error') AS log_id,
    last(message ORDER BY ts, log_id) FILTER (line_type = 'app_error') AS message
FROM week_of_lines
WHERE trace != ''
GROUP BY service_name, trace
HAVING error_lines > 0 AND max(status) < 500
