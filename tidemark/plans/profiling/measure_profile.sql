-- uses: inventory_columns, mirror_values
SELECT database_name, table_name, column_name, count(*) AS number_count, count(*) FILTER (n < 0) AS negative_count,
    sum(n) AS value_sum, min(n) AS value_min, max(n) AS value_max, avg(n) AS value_avg
FROM (SELECT *, numbers[column_name] AS n FROM inventory_columns JOIN mirror_values USING (database_name, table_name))
WHERE n IS NOT NULL AND NOT is_sensitive AND NOT is_view AND NOT starts_with(column_name, '_peerdb')
    AND (regexp_matches(column_type, 'Int|Float|Decimal') OR regexp_matches(lowered,
        'sales|mrp|amount|revenue|value|price|qty|quantity|net|gross|disc|tax|margin|bfd|total|cost|markdown|rebate|'
        || 'promo|coupon|gmv'))
GROUP BY ALL
