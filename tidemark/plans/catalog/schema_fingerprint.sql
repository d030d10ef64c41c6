-- uses: table_inventory, structure_hashes
SELECT database_name, table_name, current_hash AS structure_hash
FROM structure_hashes SEMI JOIN table_inventory USING (database_name, table_name)
