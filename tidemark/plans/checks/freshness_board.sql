-- uses: latest_results, adaptive_freshness, tracked_segments
WITH segments AS (
    SELECT database_name, table_name, string_agg(variable, '|' ORDER BY variable) AS tracked,
        string_agg(variable, '|' ORDER BY variable) FILTER (status IN ('warn', 'fail')) AS late,
        bool_or(status = 'fail') AS any_fail, bool_or(status = 'warn') AS any_warn
    FROM tracked_segments
    LEFT JOIN (FROM latest_results WHERE check_type = 'variable_freshness') USING (database_name, table_name, variable)
    GROUP BY ALL
)
SELECT database_name, table_name, doc ->> 'sub_status' AS check_status, doc ->> '$.sync.sub_status' AS sync_status,
    CASE WHEN any_fail OR (doc ->> '$.data.sub_status') = 'dead' THEN 'dead' WHEN any_warn THEN 'stale'
         ELSE doc ->> '$.data.sub_status' END AS data_status,
    freshness_status AS legacy_status, coalesce(check_status != legacy_status, false) AS mismatch,
    coalesce(tracked, '') AS tracked_variables, coalesce(late, '') AS late_variables
FROM (
    FROM (FROM latest_results WHERE check_type = 'freshness' AND variable = '')
    FULL JOIN adaptive_freshness USING (database_name, table_name)
) LEFT JOIN segments USING (database_name, table_name)
