SELECT alert_id,
    row_number() OVER (ORDER BY severity != 'critical', severity != 'warn', fired_at DESC, alert_id)::INTEGER
        AS rank_no,
    alert_type, severity, service_name, provider, message, fired_at
FROM alert_queue WHERE acknowledged_at IS NULL QUALIFY rank_no <= 50
