-- uses: table_inventory
SELECT *, lower(column_name) AS lowered, regexp_matches(lowered, '^(_peerdb|_sign|_ver|__)') AS is_technical,
    database_name = 'people_hr' AS is_sensitive
FROM (
    SELECT database_name, table_name, is_view, unnest(column_list, recursive := true),
        generate_subscripts(column_list, 1) AS position
    FROM table_inventory JOIN warehouse_tables USING (database_name, table_name)
)
