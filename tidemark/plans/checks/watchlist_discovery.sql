SELECT database_name, table_name, watch.*, false AS is_new FROM table_catalog WHERE watch IS NOT NULL
UNION ALL
SELECT database_name, table_name, 1560, true, true, true
FROM warehouse_tables ANTI JOIN (FROM table_catalog WHERE watch IS NOT NULL) USING (database_name, table_name)
WHERE total_rows > 0 AND list_contains([c.column_name FOR c IN column_list], '_peerdb_synced_at')
    AND NOT starts_with(table_name, '_peerdb_raw_mirror') AND NOT contains(table_name, '_backup_2')
