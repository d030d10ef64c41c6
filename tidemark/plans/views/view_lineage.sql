-- uses: view_texts, table_freshness
WITH RECURSIVE edges AS (
    SELECT view_name, unnest(sources) AS source_table FROM view_texts
), reached(view_name, source_table, depth) USING KEY (view_name, source_table) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.view_name, e.source_table, r.depth + 1
    FROM reached r JOIN edges e ON e.view_name = r.source_table
    ANTI JOIN recurring.reached known ON known.view_name = r.view_name AND known.source_table = e.source_table
)
SELECT v.database_name, v.table_name, source_table, depth,
    CASE WHEN source_table IN (SELECT view_name FROM view_texts) THEN 'view'
         WHEN source_table IN (SELECT database_name || '.' || table_name FROM warehouse_tables) THEN 'listed'
         ELSE 'missing' END AS source_kind,
    f.status AS source_status
FROM reached JOIN view_texts v USING (view_name)
LEFT JOIN table_freshness f ON f.database_name || '.' || f.table_name = source_table
