-- The service lines of the last 168 hours, with each request's interval and whether it timed out.
-- uses: parsed_lines
SELECT l.*, ts + to_microseconds(round(latency_s * 1e6)::BIGINT + 1000000) AS ends_at,
    coalesce(status >= 500 AND (status = 504 OR contains(message, 'maximum request timeout')
                                OR latency_s >= coalesce(nullif(timeout_seconds, 0), 300) - 5), false) AS is_timeout
FROM parsed_lines l LEFT JOIN service_registry USING (service_name)
WHERE kind = 'service' AND service_name IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 168 HOUR
