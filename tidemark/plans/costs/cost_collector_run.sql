-- uses: cost_rows
SELECT cost_source, resource_name, period_start, cost_usd, monthly_budget_usd,
    CASE WHEN monthly_budget_usd > 0 THEN 100 * cost_usd * to_whole_month / monthly_budget_usd END AS budget_pct,
    CASE WHEN budget_pct >= 90 THEN 'critical' WHEN budget_pct >= 70 THEN 'warn' END AS burn_severity, avg_30d, is_spike
FROM cost_rows WHERE period_start = '2024-01-30'
