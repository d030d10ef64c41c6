-- uses: parsed_lines
WITH recent AS (
    FROM parsed_lines
    WHERE kind = 'service' AND ts <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
        AND ts >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 65 MINUTE
), paths AS (
    SELECT service_name, endpoint, count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM recent WHERE line_type = 'request' GROUP BY ALL
), bad AS (
    SELECT service_name, string_agg(endpoint, '|' ORDER BY errors DESC, endpoint) AS paths,
        sum(requests) AS requests, sum(errors) AS errors
    FROM paths WHERE requests >= 3 AND 2 * errors >= requests GROUP BY ALL
)
SELECT service_name,
    (SELECT count(*) FROM recent
     WHERE recent.service_name = r.service_name AND is_severe
         AND coalesce(http_request.status, 0) < 500) error_log_count,
    coalesce(paths, '') AS bad_paths, coalesce(requests, 0)::BIGINT AS bad_requests,
    coalesce(errors, 0)::BIGINT AS bad_errors
FROM service_registry r LEFT JOIN bad USING (service_name)
WHERE active AND platform = 'service'
