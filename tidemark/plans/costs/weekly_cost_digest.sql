-- uses: cost_rows, budgets_in_force
WITH weeks AS (
    SELECT cost_source, sum(cost_usd) FILTER (period_start >= '2024-01-24') AS this_week_usd,
        coalesce(sum(cost_usd) FILTER (period_start BETWEEN '2024-01-17' AND '2024-01-23'), 0) AS last_week_usd
    FROM cost_rows GROUP BY ALL HAVING this_week_usd IS NOT NULL
)
SELECT weeks.*, IF(last_week_usd = 0, 0, 100 * (this_week_usd - last_week_usd) / last_week_usd) AS change_pct,
    CASE WHEN change_pct > 5 THEN 'up' WHEN change_pct < -5 THEN 'down' ELSE 'stable' END AS trend,
    CASE WHEN change_pct > 20 THEN 'red' WHEN change_pct > 5 THEN 'amber' ELSE 'green' END AS band, monthly_budget_usd
FROM weeks LEFT JOIN (FROM budgets_in_force WHERE resource_name = '*') USING (cost_source)
UNION ALL
SELECT '(total)', sum(this_week_usd), sum(last_week_usd), NULL, NULL, NULL, NULL FROM weeks HAVING count(*) > 0
