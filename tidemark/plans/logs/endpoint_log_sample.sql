-- uses: week_of_lines, server_error_reasons
WITH eligible AS (
    FROM week_of_lines WHERE line_type = 'request'
    QUALIFY status < 500
        OR row_number() OVER (PARTITION BY service_name, endpoint, status >= 500 ORDER BY ts DESC, log_id DESC) <= 20
), chosen AS (
    FROM eligible
    QUALIFY row_number() OVER (PARTITION BY service_name, endpoint ORDER BY status < 500, ts DESC, log_id DESC) <= 50
)
SELECT log_id, service_name, endpoint,
    row_number() OVER (PARTITION BY service_name, endpoint ORDER BY ts DESC, log_id DESC)::INTEGER AS rank_no,
    ts, status, is_timeout, reason
FROM chosen LEFT JOIN server_error_reasons USING (log_id)
