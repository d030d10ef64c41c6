-- uses: table_inventory, mirror_values
WITH covered AS (
    SELECT database_name, table_name, database_name || '.' || table_name AS name,
        trim(split_part(w.sorting_key, ',', 1)) AS key_column, [c.column_name FOR c IN column_list] AS names
    FROM warehouse_tables w SEMI JOIN table_inventory USING (database_name, table_name)
    WHERE database_name != 'people_hr'
), marked AS (
    SELECT database_name || '.' || table_name AS name, texts, is_live,
        IF(versioned, rank() OVER versions = 1 AND bool_and(is_live) OVER versions, is_live) AS is_current
    FROM mirror_values
    WINDOW versions AS (PARTITION BY database_name, table_name, key ORDER BY row_version DESC)
), cells AS (
    SELECT name, on_column, texts[on_column] AS value, count(*) AS n, bool_or(is_current) AS is_current
    FROM marked, (SELECT DISTINCT key_column AS on_column FROM covered WHERE ends_with(key_column, '_id'))
    WHERE is_live AND texts[on_column] IS NOT NULL
    GROUP BY ALL
), children AS (
    SELECT *, (sum(n) OVER own)::BIGINT AS child_rows, count(*) FILTER (is_current) OVER own AS child_keys
    FROM cells JOIN covered USING (name) WHERE list_contains(names, on_column)
    WINDOW own AS (PARTITION BY name, on_column)
), links AS (
    SELECT c.database_name, c.table_name, p.name AS to_table, on_column, child_rows, sum(c.n)::BIGINT AS matched_rows,
        any_value(child_keys) - count(*) FILTER (c.is_current AND p.is_current) AS orphan_keys
    FROM children c JOIN (FROM cells JOIN covered USING (name) WHERE key_column = on_column) p USING (on_column, value)
    WHERE p.name != c.name
    GROUP BY c.database_name, c.table_name, p.name, on_column, child_rows
)
SELECT links.*, list_contains(relationships, {'to_table': to_table, 'on_column': on_column}) IS NOT TRUE AS is_new
FROM links LEFT JOIN table_catalog USING (database_name, table_name)
WHERE 10 * matched_rows >= 9 * child_rows
