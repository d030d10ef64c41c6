-- uses: text_value_counts
SELECT database_name, table_name, column_name,
    row_number() OVER (per_column ORDER BY row_count DESC, value)::INTEGER AS value_rank, left(value, 64) AS top_value,
    row_count, count(*) OVER per_column AS distinct_count
FROM text_value_counts
WINDOW per_column AS (PARTITION BY database_name, table_name, column_name)
QUALIFY value_rank <= 8 AND distinct_count BETWEEN 3 AND 65
