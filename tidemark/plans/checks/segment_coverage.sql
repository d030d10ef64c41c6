-- uses: tracked_segments, stored_segment_values, segment_sightings, entity_like_names
WITH expected AS (
    SELECT *, (database_name, table_name, variable, segment_value) NOT IN (
        SELECT (database_name, table_name, variable, segment_value) FROM segment_sightings) AS missing
    FROM stored_segment_values WHERE lifecycle = 'active' AND variable NOT IN (FROM entity_like_names)
)
SELECT database_name, table_name, variable, count(segment_value) AS expected_count,
    count(*) FILTER (missing) missing_count,
    coalesce(array_to_string(list_sort(list(segment_value) FILTER (missing))[:50], '|'), '') AS missing_values,
    CASE WHEN missing_count >= 3 AND missing_count >= expected_count // 2 THEN 'fail'
         WHEN missing_count > 0 THEN 'warn' ELSE 'ok' END AS status
FROM tracked_segments LEFT JOIN expected USING (database_name, table_name, variable)
GROUP BY database_name, table_name, variable
