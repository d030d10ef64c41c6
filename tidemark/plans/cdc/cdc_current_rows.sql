-- uses: mirror_values
SELECT database_name, table_name, array_to_string([coalesce(part, 'null') FOR part IN key], '|') AS record_key,
    row_version, synced_at, platform, net_sales
FROM mirror_values WHERE versioned
QUALIFY is_live AND 1 = row_number() OVER (
    PARTITION BY database_name, table_name, key
    ORDER BY row_version DESC, is_live, synced_at DESC, net_sales DESC, platform DESC)
