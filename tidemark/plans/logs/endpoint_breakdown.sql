-- uses: week_of_lines, trace_attribution
WITH counted AS (
    SELECT service_name, endpoint, count(*) AS requests, count(*) FILTER (status >= 500) AS errors,
        count(*) FILTER (is_timeout) AS timeouts
    FROM week_of_lines WHERE line_type = 'request' GROUP BY ALL
), joined AS (
    SELECT counted.*, count(trace) AS logged_errors
    FROM counted LEFT JOIN trace_attribution USING (service_name, endpoint) GROUP BY ALL
)
SELECT *, 100 * (errors - timeouts + logged_errors) / requests AS error_rate_pct,
    row_number() OVER (
        PARTITION BY service_name ORDER BY errors - timeouts + logged_errors DESC, timeouts DESC, requests DESC,
        endpoint
    )::INTEGER AS rank_no
FROM joined
