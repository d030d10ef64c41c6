-- uses: inventory_columns, mirror_values
FROM (
    SELECT DISTINCT database_name, table_name, column_name, texts[column_name] AS sample_value
    FROM inventory_columns JOIN mirror_values USING (database_name, table_name)
    WHERE NOT is_sensitive AND is_recent AND regexp_matches(column_type, 'LowCardinality|Enum|Bool|UInt8')
        AND length(sample_value) <= 64
)
QUALIFY count(*) OVER (PARTITION BY database_name, table_name, column_name) <= 65
