-- uses: stored_rules, deduped_counts, deduped_sums
WITH totals AS (
    SELECT database_name || '.' || table_name AS name, measure, total FROM deduped_sums
    UNION ALL SELECT database_name || '.' || table_name, NULL, row_count FROM deduped_counts
), listed AS (
    SELECT database_name || '.' || table_name FROM warehouse_tables
), rules AS (
    SELECT *, table_a IN (FROM listed) AND table_b IN (FROM listed) AS known, metric = 'cross_source_agreement' AS sums
    FROM stored_rules WHERE status != 'muted'
)
SELECT database_name, table_name, rule_id,
    CASE WHEN known THEN coalesce(a.total, 0) END AS total_a, CASE WHEN known THEN coalesce(b.total, 0) END AS total_b,
    CASE WHEN NOT known THEN NULL WHEN direction != 'subset' THEN 100 * abs(total_a - total_b) / greatest(total_b, 1)
         WHEN total_b = 0 THEN 0 ELSE greatest(0, 100 * (total_a - total_b) / total_b) END AS diff_pct,
    CASE WHEN NOT known THEN 'warn'
         WHEN direction = 'subset' AND total_a <= total_b OR direction = 'a≥b' AND total_a >= total_b
             OR direction = 'a≈b' AND diff_pct <= tolerance_pct THEN 'ok'
         WHEN status = 'observe' THEN 'warn' ELSE 'fail' END AS verdict,
    IF(verdict = 'ok' AND rules.stable_runs + 1 >= 3, 'active', status) AS rule_status,
    CASE WHEN status = 'active' THEN rules.stable_runs WHEN verdict = 'ok' THEN rules.stable_runs + 1
        ELSE 0 END stable_runs
FROM rules
LEFT JOIN totals a ON a.name = table_a AND a.measure IS NOT DISTINCT FROM IF(sums, measure_a, NULL)
LEFT JOIN totals b ON b.name = table_b AND b.measure IS NOT DISTINCT FROM IF(sums, measure_b, NULL)
