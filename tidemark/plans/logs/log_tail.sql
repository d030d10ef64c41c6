-- uses: parsed_lines
WITH recent AS (
    SELECT *, labels['execution_name'] AS execution,
        first_value(labels['execution_name'])
            OVER (PARTITION BY kind, service_name ORDER BY ts DESC, log_id DESC) newest
    FROM parsed_lines
    WHERE service_name IS NOT NULL
        AND ts >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - to_hours(CASE kind WHEN 'service' THEN 24 WHEN 'job'
            THEN 48 END)
)
SELECT log_id, kind, service_name,
    row_number() OVER (PARTITION BY kind, service_name ORDER BY ts DESC, log_id DESC)::INTEGER AS rank_no,
    ts, coalesce(severity, 'DEFAULT') AS severity,
    CASE WHEN http_request IS NULL THEN message ELSE left(trim(
        concat(http_request.method, ' ', http_request.url, ' → ', http_request.status, ' (', http_request.latency, ') ',
               message), E' \t\r\n'), 4000) END AS line
FROM recent
WHERE kind = 'service' OR coalesce(newest, '') = '' OR execution = newest
QUALIFY rank_no <= 200
