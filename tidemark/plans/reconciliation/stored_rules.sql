SELECT database_name, table_name, database_name || '.' || table_name AS table_a, unnest(recon_rules, recursive := true)
FROM table_catalog
