-- Every incident with its opening result and, if it is over, the resolving one.
WITH scoped AS (
    SELECT * REPLACE (IF(check_type = 'reconciliation', 'rule:' || rule_id, coalesce(variable, '')) AS variable)
    FROM check_results WHERE NOT (check_type = 'reconciliation' AND (status = 'warn' OR rule_id IS NULL))
), numbered AS (
    SELECT *, row_number() OVER ordered AS n, lag(status, 1, 'ok') OVER ordered AS previous,
        count(*) OVER scope AS total
    FROM scoped
    WINDOW scope AS (PARTITION BY database_name, table_name, variable, check_type),
        ordered AS (scope ORDER BY run_ts, result_id)
)
SELECT result_id AS opened_result_id, database_name, table_name, variable, check_type,
    IF(status = 'fail', 'critical', 'warn') AS severity, run_ts AS opened_at, lead(run_ts) OVER turns AS resolved_at,
    coalesce(lead(n) OVER turns, total + 1) - n AS bad_results, lead(result_id) OVER turns AS resolved_result_id, status
FROM numbered WHERE (status = 'ok') != (previous = 'ok')
WINDOW turns AS (PARTITION BY database_name, table_name, variable, check_type ORDER BY n)
QUALIFY status != 'ok'
