-- uses: parsed_responses
WITH earliest AS (
    SELECT subject, fetched_at, coalesce(doc ->> 'by', 'dashboard') AS actor
    FROM parsed_responses WHERE kind = 'alert_ack' AND http_status = 200
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at, response_id) = 1
)
SELECT alert_id, coalesce(fetched_at, acknowledged_at) AS acknowledged_at, coalesce(actor, ack_by) AS ack_by,
    actor IS NOT NULL AS newly_acknowledged
FROM alert_queue LEFT JOIN earliest ON subject = alert_id AND acknowledged_at IS NULL
