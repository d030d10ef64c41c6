SELECT database_name, table_name, sha256(coalesce(
    array_to_string([c.column_name || ':' || c.column_type FOR c IN list_sort(column_list)], ';'), '')) AS current_hash
FROM warehouse_tables
