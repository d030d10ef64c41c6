-- One row per live mirrored row and tracked segment in which it has a value.
-- uses: tracked_segments, mirror_values
SELECT database_name, table_name, variable, texts[variable] AS segment_value, event_time, is_recent
FROM tracked_segments JOIN mirror_values USING (database_name, table_name)
WHERE is_live AND segment_value IS NOT NULL
