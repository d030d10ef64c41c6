-- The deduplicated sum of every column that holds numbers.
-- uses: mirror_values
WITH flagged AS (
    SELECT *, first_value(is_live) OVER (PARTITION BY database_name, table_name, key ORDER BY row_version DESC, is_live)
        AS is_current
    FROM mirror_values
), counted AS (
    FROM (
        SELECT database_name, table_name, key, versioned, row_version, is_live, is_current,
            unnest(list_filter(map_entries(numbers), lambda cell: cell.value IS NOT NULL)) AS cell
        FROM flagged
    )
    QUALIFY IF(versioned, is_current AND 1 = row_number() OVER (
        PARTITION BY database_name, table_name, key, cell.key ORDER BY row_version DESC, cell.value DESC), is_live)
)
SELECT database_name, table_name, cell.key AS measure, sum(cell.value::TEXT::DECIMAL(38, 10))::DOUBLE AS total
FROM counted GROUP BY ALL
