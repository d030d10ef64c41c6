-- The daily costs of all sources, each with the budget that applies and its trailing mean.
-- uses: billing_daily_costs, vendor_daily_costs, budgets_in_force
WITH days AS (
    SELECT cost_source, resource_name, period_start, sum(cost_usd) AS cost_usd
    FROM (FROM billing_daily_costs UNION ALL FROM vendor_daily_costs) GROUP BY ALL
), trailed AS (
    SELECT d.*, avg(e.cost_usd) AS avg_30d, count(e.cost_usd) AS baseline_days
    FROM days d LEFT JOIN days e ON e.cost_source = d.cost_source AND e.resource_name = d.resource_name
        AND e.period_start BETWEEN d.period_start - 30 AND d.period_start - 1
    GROUP BY ALL
), budgets AS (
    SELECT *, struct_pack(monthly_budget_usd, warn_threshold_pct, critical_threshold_pct) AS terms FROM budgets_in_force
)
SELECT t.*, unnest(IF(own.monthly_budget_usd != 0, own.terms, overall.terms)),
    coalesce(cost_usd > 5 AND cost_usd > 2 * avg_30d, false) AS is_spike,
    day(last_day(period_start)) / day(period_start) AS to_whole_month
FROM trailed t
LEFT JOIN budgets own
    USING (cost_source, resource_name)
LEFT JOIN budgets overall
    ON overall.cost_source = t.cost_source AND overall.resource_name = '*'
