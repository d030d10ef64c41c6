-- uses: parsed_responses
WITH reports AS (
    FROM parsed_responses WHERE http_status = 200 AND report_day IS NOT NULL AND doc IS NOT NULL
), amounts AS (
    SELECT response_id, g ->> '$.Keys[0]' AS resource_name, g ->> '$.Metrics.UnblendedCost.Amount' AS amount
    FROM (SELECT *, unnest(json_extract(doc, '$.ResultsByTime[0].Groups[*]')) AS g FROM reports
        WHERE kind = 'cost_groups')
    WHERE try_cast(amount AS DOUBLE) > 0 AND resource_name IS NOT NULL
    UNION ALL SELECT response_id, '*', doc ->> '$.result.grandTotalCHC' FROM reports WHERE kind = 'cost_credits'
    UNION ALL
    SELECT response_id, '*', unnest(doc ->> '$.data[*].results[*].amount.value') FROM reports WHERE kind = 'cost_nested'
    UNION ALL
    SELECT response_id, '*', unnest(doc ->> '$.data[*].results[*].amount') FROM reports WHERE kind = 'cost_flat'
), yields AS (
    SELECT response_id, resource_name, coalesce(sum(try_cast(amount AS DECIMAL(30, 12))), 0)::DOUBLE AS amount
    FROM amounts GROUP BY ALL
)
SELECT subject AS cost_source, resource_name, report_day AS period_start,
    last(amount ORDER BY fetched_at, response_id) AS cost_usd,
    first(IF(kind = 'cost_credits', amount, NULL) ORDER BY fetched_at, response_id) AS units_consumed,
    first(IF(kind = 'cost_credits', 'CHC', 'USD') ORDER BY fetched_at, response_id) AS unit_type
FROM yields JOIN reports USING (response_id) WHERE amount > 0 OR kind = 'cost_credits' GROUP BY ALL
