-- uses: background_errors
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER ordered > 2000000, true) AS starts
    FROM background_errors WINDOW ordered AS (PARTITION BY service_name ORDER BY ts, log_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY service_name ORDER BY ts, log_id) AS burst_no FROM marked
), bursts AS (
    SELECT service_name, burst_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS line_count,
        string_agg(message, chr(10) ORDER BY ts, log_id) AS burst_text
    FROM numbered GROUP BY ALL
), novel AS (
    SELECT *, burst_no = min(burst_no) OVER (PARTITION BY service_name, burst_text) AS is_first FROM bursts
)
SELECT * EXCLUDE (is_first),
    is_first AND count(*) FILTER (is_first) OVER (PARTITION BY service_name ORDER BY burst_no) <= 5 AS is_example
FROM novel
