WITH counts AS (
    SELECT *, CASE WHEN json_valid(observed) THEN try_cast(observed ->> 'row_count' AS BIGINT) END AS recorded
    FROM check_results WHERE check_type = 'volume' AND coalesce(variable, '') = '' AND recorded IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY run_ts DESC, result_id DESC) = 1
)
SELECT database_name, table_name, coalesce(total_rows, 0) AS row_count, nullif(recorded, 0) AS baseline,
    100 * (baseline - row_count) / baseline AS drop_pct,
    CASE WHEN drop_pct >= 30 THEN 'fail' WHEN drop_pct >= 5 THEN 'warn' ELSE 'ok' END AS status
FROM table_catalog LEFT JOIN warehouse_tables USING (database_name, table_name)
LEFT JOIN counts USING (database_name, table_name)
WHERE target_status = 'active'
