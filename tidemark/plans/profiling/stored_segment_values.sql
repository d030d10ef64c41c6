SELECT database_name, table_name, unnest(segment_values, recursive := true) FROM table_catalog
