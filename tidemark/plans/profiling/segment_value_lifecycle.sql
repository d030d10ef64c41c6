-- uses: segment_sightings, stored_segment_values, value_cadence
WITH seen AS (
    SELECT DISTINCT database_name, table_name, variable, segment_value
    FROM segment_sightings WHERE is_recent AND length(segment_value) <= 64
)
SELECT seen.*, 'active' AS lifecycle, coalesce(first_seen, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS first_seen,
    TIMESTAMPTZ '2024-01-31 00:00:00+00' AS last_seen, value_cadence.cadence_weeks,
    CASE stored.lifecycle WHEN 'active' THEN 'refreshed' WHEN 'retired' THEN 'revived' ELSE 'new' END AS change_type
FROM seen LEFT JOIN stored_segment_values stored USING (database_name, table_name, variable, segment_value)
LEFT JOIN value_cadence USING (database_name, table_name, variable, segment_value)
UNION ALL
SELECT * REPLACE ('retired' AS lifecycle), IF(lifecycle = 'active', 'retired', 'unchanged')
FROM stored_segment_values ANTI JOIN seen USING (database_name, table_name, variable, segment_value)
