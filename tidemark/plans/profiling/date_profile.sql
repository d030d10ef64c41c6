-- uses: inventory_columns, mirror_values
WITH candidates AS (
    FROM inventory_columns
    WHERE NOT is_sensitive AND NOT is_technical
        AND (contains(column_type, 'Date') OR regexp_matches(lowered, 'date|time|day|month|period'))
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY position) <= 12
)
SELECT database_name, table_name, column_name, min(t)::DATE AS min_date, max(t)::DATE AS max_date,
    count(*) AS date_count,
    count(*) FILTER (t > TIMESTAMP '2024-02-01') AS future_count,
    count(DISTINCT t::DATE) FILTER (t >= DATE '2024-01-31' - 90) AS active_days_90
FROM (
    SELECT *, timezone('UTC', times[column_name]) AS t FROM candidates JOIN mirror_values
        USING (database_name, table_name)
)
WHERE is_live AND t IS NOT NULL GROUP BY ALL
