WITH runs AS (
    SELECT *, row_number() OVER ordered AS n,
        count(*) FILTER (status = 'ok') OVER (ordered ROWS 2 PRECEDING) = 3 AS third_pass
    FROM check_results WHERE check_type = 'reconciliation' AND rule_id IS NOT NULL
    WINDOW ordered AS (PARTITION BY rule_id ORDER BY run_ts, result_id)
), promoted AS (
    SELECT *, min(n) FILTER (third_pass) OVER (PARTITION BY rule_id) AS promotion FROM runs
)
SELECT rule_id, count(*) AS runs, IF(promotion IS NULL, 'observe', 'active') AS rule_status,
    IF(promotion IS NULL, count(*) - coalesce(max(n) FILTER (status != 'ok'), 0), 3)::INTEGER AS stable_runs,
    max(run_ts) FILTER (n = promotion) AS promoted_at,
    count(*) FILTER (n > promotion AND status != 'ok') AS breaches_since
FROM promoted GROUP BY rule_id, promotion
