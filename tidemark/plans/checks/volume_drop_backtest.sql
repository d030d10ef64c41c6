WITH counts AS (
    SELECT *, CASE WHEN json_valid(observed) THEN try_cast(observed ->> 'row_count' AS BIGINT) END AS row_count
    FROM check_results WHERE check_type = 'volume' AND coalesce(variable, '') = '' AND row_count IS NOT NULL
)
SELECT result_id, database_name, table_name, run_ts, row_count,
    nullif(lag(row_count) OVER (PARTITION BY database_name, table_name ORDER BY run_ts, result_id), 0) AS baseline,
    100 * (baseline - row_count) / baseline AS drop_pct, IF(drop_pct >= 30, 'fail', 'warn') AS status
FROM counts QUALIFY drop_pct >= 5
