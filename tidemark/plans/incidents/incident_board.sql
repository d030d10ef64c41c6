-- uses: incident_lifecycle
SELECT opened_result_id,
    row_number() OVER (ORDER BY resolved_at IS NOT NULL, opened_at DESC, opened_result_id DESC)::INTEGER AS rank_no,
    database_name, table_name, variable, check_type, severity, opened_at, resolved_at
FROM incident_lifecycle QUALIFY rank_no <= 200
