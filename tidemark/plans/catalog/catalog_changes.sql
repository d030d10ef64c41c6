-- uses: table_inventory, schema_fingerprint
SELECT database_name, table_name,
    CASE WHEN engine IS NULL THEN 'dropped' WHEN column_count = 0 THEN 'skipped' WHEN retired IS NULL THEN 'new'
         WHEN c.structure_hash = i.structure_hash AND (classifier_version = '3' OR updated_by = 'human')
             THEN 'unchanged'
         ELSE 'changed' END AS change_type,
    change_type = 'dropped' AND updated_by != 'human' AS retire_entry, change_type = 'dropped' AS retire_targets
FROM (FROM table_inventory JOIN schema_fingerprint USING (database_name, table_name)) i
FULL JOIN table_catalog c USING (database_name, table_name)
