-- uses: tracked_segments, stored_rules
WITH wanted(database_name, table_name, metric, table_b, dimension, direction, tolerance_pct) AS (
    SELECT database_name, table_name, 'segment_vs_total', database_name || '.' || table_name, variable, 'a≈b', 1::DOUBLE
    FROM tracked_segments
    UNION
    SELECT database_name, table_name, 'referential_integrity', r.to_table, r.on_column, 'subset', 0
    FROM (SELECT *, unnest(relationships) AS r FROM table_catalog) WHERE r.to_table != '' AND r.on_column != ''
    UNION
    SELECT database_name, table_name, 'duplicate_concept_divergence', use_instead, '', 'a≈b', 2
    FROM table_catalog WHERE NOT authoritative AND use_instead != ''
)
SELECT database_name, table_name, metric, table_b, dimension, coalesce(nullif(concept, ''), 'unknown') AS concept,
    direction, tolerance_pct, 'observe' AS status
FROM wanted JOIN table_catalog USING (database_name, table_name)
ANTI JOIN (SELECT * REPLACE (coalesce(dimension, '') AS dimension) FROM stored_rules)
    USING (database_name, table_name, metric, table_b, dimension)
WHERE NOT retired
