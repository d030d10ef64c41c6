-- uses: incident_spans
-- omits: context_json
SELECT opened_result_id, 'data_' || check_type AS alert_type, severity,
    database_name || '.' || table_name AS service_name,
    concat(check_type, ' ', status, ' on ', service_name, ' [' || nullif(variable, '') || ']') AS message,
    opened_at AS fired_at
FROM incident_spans
