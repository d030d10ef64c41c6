-- uses: incident_spans
SELECT * EXCLUDE (resolved_result_id, status) FROM incident_spans
