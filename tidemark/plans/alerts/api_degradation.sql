-- uses: parsed_responses
WITH newest AS (
    FROM parsed_responses WHERE kind = 'call_stats'
        AND fetched_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT subject, 'api_degradation' AS alert_type, 'warn' AS severity,
    try_cast(doc ->> 'error_rate_pct' AS DOUBLE) AS error_rate_pct,
    try_cast(doc ->> 'avg_latency_ms' AS DOUBLE) AS avg_latency_ms
FROM newest WHERE json_type(doc, '$.error_rate_pct') != 'VARCHAR' AND error_rate_pct > 10
