-- uses: week_of_lines
SELECT log_id, service_name, ts, message
FROM (FROM week_of_lines WHERE line_type = 'app_error') e
ANTI JOIN (FROM week_of_lines WHERE line_type = 'request' AND trace != '') USING (service_name, trace)
ANTI JOIN (FROM week_of_lines WHERE status >= 500) f ON f.service_name = e.service_name AND e.ts BETWEEN f.ts
    AND f.ends_at
