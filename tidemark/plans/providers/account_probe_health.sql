-- uses: parsed_responses
WITH probes AS (
    SELECT *, try_cast(doc ->> 'balance' AS DOUBLE) AS amount,
        CASE WHEN http_status IS NULL THEN 'no_connection' WHEN http_status = 401 THEN 'invalid_key'
             WHEN http_status >= 400 THEN 'http_error' WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
             WHEN (doc ->> 'errorId') != '0' THEN 'vendor_error'
             WHEN amount IS NULL AND kind = 'balance_probe' THEN 'no_balance' WHEN amount <= 0
                 THEN 'exhausted' END AS reason
    FROM parsed_responses WHERE kind IN ('key_probe', 'balance_probe')
)
SELECT response_id, subject AS provider, fetched_at AS polled_at,
    IF(reason IS NULL, 'operational', 'major_outage') AS overall_status, reason,
    CASE WHEN coalesce(reason, 'exhausted') = 'exhausted' THEN amount END AS balance
FROM probes
