-- How often each value of each table's first 40 text columns occurs in its recent rows.
-- uses: inventory_columns, mirror_values
WITH candidates AS (
    FROM inventory_columns
    WHERE NOT is_sensitive AND NOT is_technical AND regexp_matches(column_type, 'String|LowCardinality|Enum')
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY position) <= 40
)
SELECT database_name, table_name, column_name, texts[column_name] AS value, count(*) AS row_count
FROM candidates JOIN mirror_values USING (database_name, table_name)
WHERE is_live AND is_recent AND value IS NOT NULL GROUP BY ALL
