WITH sums AS (
    SELECT service_name, collected_at, sum(error_rate_pct) OVER recent AS r, count(error_rate_pct) OVER recent AS n,
        sum(error_rate_pct) OVER baseline AS b, count(error_rate_pct) OVER baseline AS m
    FROM service_health WHERE platform = 'service'
    WINDOW history AS (PARTITION BY service_name ORDER BY epoch_us(collected_at)),
        recent AS (history RANGE BETWEEN 7200000000 PRECEDING AND CURRENT ROW),
        baseline AS (history RANGE BETWEEN 604800000000 PRECEDING AND 7200000001 PRECEDING)
)
SELECT service_name, collected_at, r::DOUBLE / n AS recent_avg, b::DOUBLE / m AS baseline_avg
FROM sums WHERE r > 5 * n AND r * m > 2 * b * n
