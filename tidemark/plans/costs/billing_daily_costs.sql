SELECT cost_source, service.description AS resource_name, timezone('UTC', usage_start_time)::DATE AS period_start,
    coalesce(sum(cost / nullif(currency_conversion_rate, 0)), 0)::DOUBLE AS cost_usd,
    coalesce(sum(usage.amount), 0) AS units_consumed, max(usage.unit) AS unit_type
FROM billing_export WHERE cost > 0 AND service.description IS NOT NULL GROUP BY ALL
