-- uses: parsed_lines
WITH marked AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY service_name ORDER BY ts, log_id) > 2000000 AS starts
    FROM parsed_lines WHERE kind = 'service' AND service_name IS NOT NULL AND line_type = 'app_error'
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY service_name ORDER BY ts, log_id) AS burst FROM marked
)
SELECT service_name, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS line_count,
    first(message ORDER BY ts, log_id) AS first_message
FROM numbered GROUP BY service_name, burst
