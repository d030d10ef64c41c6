-- uses: cost_rows
WITH weeks AS (
    SELECT cost_source, resource_name, monthly_budget_usd,
        sum(cost_usd) FILTER (period_start >= '2024-01-24') this_week_usd,
        coalesce(sum(cost_usd) FILTER (period_start BETWEEN '2024-01-17' AND '2024-01-23'), 0) AS last_week_usd
    FROM cost_rows GROUP BY ALL
)
SELECT cost_source, resource_name,
    row_number() OVER (ORDER BY this_week_usd DESC, cost_source, resource_name)::INTEGER AS rank_no,
    this_week_usd, last_week_usd, monthly_budget_usd
FROM weeks WHERE this_week_usd IS NOT NULL QUALIFY rank_no <= 50
