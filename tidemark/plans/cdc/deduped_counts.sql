-- uses: mirror_values
WITH keys AS (
    SELECT database_name, table_name, keyed, versioned, key,
        first(is_live ORDER BY row_version DESC, is_live) AS is_current,
        count(*) FILTER (is_live) AS live
    FROM mirror_values GROUP BY ALL
)
SELECT database_name, table_name,
    CASE WHEN versioned THEN count(*) FILTER (is_current) WHEN keyed THEN count(*)
        ELSE sum(live) END::BIGINT AS row_count
FROM keys GROUP BY database_name, table_name, keyed, versioned
