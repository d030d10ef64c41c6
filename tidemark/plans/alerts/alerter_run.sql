-- uses: provider_poll_run
WITH waiting AS (
    SELECT *, coalesce(nullif(provider, ''), nullif(split_part(service_name, '-', 1), '')) AS vendor,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(alert_type, '_')], ' ') AS title
    FROM alert_queue WHERE acknowledged_at IS NULL AND fired_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 HOUR
)
SELECT alert_id,
    row_number() OVER (ORDER BY severity != 'critical', severity != 'warn', fired_at DESC, alert_id) AS send_order,
    severity,
    IF(severity = 'critical', '[CRITICAL] ', '[WARN] ') || title || ' — '
        || coalesce(nullif(service_name, ''), nullif(w.provider, ''), 'Monitor') AS subject,
    vendor AS provider, nullif(overall_status, 'operational') AS provider_status,
    TIMESTAMPTZ '2024-01-31 00:00:00+00' AS acknowledged_at, 'alerter' AS ack_by
FROM waiting w LEFT JOIN provider_poll_run p ON p.provider = vendor
