-- uses: parsed_lines
SELECT service_name, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS window_start,
    count(status) AS request_count, count(*) FILTER (status >= 500) AS error_count,
    IF(request_count = 0, 0, 100 * error_count / request_count) AS error_rate_pct,
    count(*) FILTER (is_severe AND coalesce(status, 0) < 500) AS error_log_count
FROM parsed_lines WHERE kind = 'service' AND service_name IS NOT NULL GROUP BY service_name, window_start
