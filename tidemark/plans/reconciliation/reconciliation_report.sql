-- uses: stored_rules
WITH latest AS (
    SELECT rule_id, status AS last_result, run_ts AS last_run, CASE WHEN json_valid(observed) THEN observed END AS doc
    FROM check_results QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY run_ts DESC, result_id DESC) = 1
)
SELECT database_name, table_name, rule_id, metric, table_b, status AS rule_status, last_result, last_run,
    try_cast(doc ->> 'a' AS DOUBLE) AS last_a, try_cast(doc ->> 'b' AS DOUBLE) AS last_b,
    try_cast(doc ->> 'diff_pct' AS DOUBLE) AS last_diff_pct
FROM stored_rules LEFT JOIN latest USING (rule_id)
