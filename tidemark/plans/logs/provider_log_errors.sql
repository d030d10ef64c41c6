-- uses: parsed_lines
WITH hours AS (
    SELECT to_timestamp(3600 * unnest(generate_series(
        ceil(epoch_us(min(ts)) / 3.6e9)::BIGINT, epoch(TIMESTAMPTZ '2024-01-31 00:00:00+00')::BIGINT // 3600)))
            AS window_end
    FROM log_entries
), windows AS (
    SELECT unnest(['textvendor', 'rankvendor', 'chatvendor']) AS provider, window_end FROM hours
), trouble AS (
    SELECT provider, ts
    FROM (SELECT *, unnest(['textvendor', 'rankvendor', 'chatvendor']) AS provider FROM parsed_lines)
    WHERE contains(text_payload, provider) AND CASE provider
        WHEN 'textvendor' THEN regexp_matches(text_payload, 'RateLimitError|APIError|Timeout')
        WHEN 'rankvendor' THEN regexp_matches(text_payload, '429|TooManyRequestsError') ELSE is_severe END
)
SELECT w.provider, window_end, count(ts) AS error_count
FROM windows w
LEFT JOIN trouble t ON t.provider = w.provider AND ts BETWEEN window_end - INTERVAL 65 MINUTE AND window_end
GROUP BY ALL
