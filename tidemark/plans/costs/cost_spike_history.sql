-- uses: cost_rows
SELECT cost_source, resource_name, period_start, cost_usd, avg_30d, baseline_days FROM cost_rows WHERE is_spike
