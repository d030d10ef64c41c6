-- uses: table_inventory, select_segments
WITH stored AS (
    SELECT database_name, table_name, unnest(segment_targets, recursive := true) FROM table_catalog
    UNION ALL SELECT database_name, table_name, '', target_status FROM table_catalog WHERE target_status IS NOT NULL
), wanted AS (
    SELECT *, true AS is_wanted
    FROM (
        SELECT database_name, table_name, '' AS variable FROM table_catalog
        UNION ALL SELECT database_name, table_name, column_name FROM select_segments
    ) SEMI JOIN (FROM table_inventory WHERE NOT is_view) USING (database_name, table_name)
)
SELECT database_name, table_name, variable, status AS previous_status,
    CASE WHEN is_wanted AND status = 'paused' THEN 'paused' WHEN is_wanted THEN 'active' WHEN engine IS NULL
        THEN 'retired'
         WHEN variable != '' AND status = 'active' THEN 'retired' ELSE status END AS status,
    event_date_column, is_static
FROM (FROM stored FULL JOIN wanted USING (database_name, table_name, variable))
JOIN table_catalog USING (database_name, table_name) LEFT JOIN table_inventory USING (database_name, table_name)
