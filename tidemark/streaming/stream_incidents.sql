-- uses: incident_spans
FROM (
    SELECT unnest([opened_result_id, resolved_result_id]) AS result_id, unnest(['opened', 'resolved']) AS event_type,
        unnest([opened_at, resolved_at]) AS event_at, opened_result_id, database_name, table_name, variable, check_type,
        severity
    FROM incident_spans
)
WHERE result_id IS NOT NULL
