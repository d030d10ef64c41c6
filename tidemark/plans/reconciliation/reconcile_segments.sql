-- uses: stored_rules, mirror_values
WITH rules AS (
    FROM stored_rules WHERE status != 'muted' AND metric = 'segment_vs_total' AND dimension IS NOT NULL
), current AS (
    SELECT database_name, table_name, rule_id, texts[dimension] IS NOT NULL AS assigned
    FROM rules JOIN mirror_values USING (database_name, table_name)
    QUALIFY is_live AND (NOT versioned OR 1 = row_number() OVER (
        PARTITION BY database_name, table_name, rule_id, key
        ORDER BY row_version DESC, is_live, synced_at DESC, net_sales DESC, platform DESC, assigned DESC))
)
SELECT database_name, table_name, rule_id, dimension, count(*) FILTER (assigned) AS segment_total,
    count(assigned) AS table_total, 100 * (table_total - segment_total) / greatest(table_total, 1) AS diff_pct,
    CASE WHEN diff_pct <= tolerance_pct THEN 'ok' WHEN status = 'observe' THEN 'warn' ELSE 'fail' END AS verdict
FROM rules LEFT JOIN current USING (database_name, table_name, rule_id)
GROUP BY database_name, table_name, rule_id, dimension, tolerance_pct, status
