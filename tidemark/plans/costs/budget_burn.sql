-- uses: cost_rows
SELECT cost_source, resource_name, period_start,
    sum(cost_usd) OVER (PARTITION BY cost_source, resource_name, last_day(period_start) ORDER BY period_start)
        AS month_to_date_usd,
    monthly_budget_usd, 100 * month_to_date_usd * to_whole_month / monthly_budget_usd AS projected_pct,
    CASE WHEN projected_pct >= critical_threshold_pct THEN 'critical'
         WHEN projected_pct >= warn_threshold_pct THEN 'warn' END AS severity
FROM cost_rows WHERE monthly_budget_usd > 0
