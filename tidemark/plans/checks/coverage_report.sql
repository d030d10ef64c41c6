-- uses: stored_segment_values, latest_results
SELECT database_name, table_name, variable, count(*) FILTER (lifecycle = 'active') AS active_values,
    count(*) FILTER (lifecycle = 'retired') AS retired_values, max(last_seen) AS last_seen, status AS last_status,
    CASE WHEN json_type(doc, '$.missing_values') = 'ARRAY'
         THEN coalesce(array_to_string(doc ->> '$.missing_values[*]', '|'), '') END AS missing_values
FROM stored_segment_values
LEFT JOIN (FROM latest_results WHERE check_type = 'variable_coverage') USING (database_name, table_name, variable)
GROUP BY ALL
