-- uses: deduped_counts, deduped_sums
SELECT database_name, table_name, row_count, coalesce(sum(total) FILTER (measure = 'net_sales'), 0) AS net_sales_sum,
    coalesce(sum(total) FILTER (measure = 'gross_sales'), 0) AS gross_sales_sum
FROM deduped_counts LEFT JOIN deduped_sums USING (database_name, table_name) GROUP BY ALL
