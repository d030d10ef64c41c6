SELECT timezone('UTC', run_ts)::DATE AS run_date, check_type, status, count(*) AS results,
    count(DISTINCT (database_name, table_name)) AS tables_checked, max(run_ts) AS last_run
FROM check_results GROUP BY ALL
