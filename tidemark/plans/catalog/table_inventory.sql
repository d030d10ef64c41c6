SELECT database_name, table_name, engine, sorting_key, total_rows, engine = 'View' AS is_view,
    len(column_list)::INTEGER AS column_count
FROM warehouse_tables
WHERE database_name NOT IN ('system', 'INFORMATION_SCHEMA', 'information_schema', 'default')
    AND NOT starts_with(table_name, '_peerdb_raw_mirror') AND NOT contains(table_name, '_backup_2')
    AND engine NOT IN ('MaterializedView', 'LiveView', 'WindowView')
