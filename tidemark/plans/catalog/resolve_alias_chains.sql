WITH RECURSIVE nodes AS (
    SELECT *, database_name || '.' || table_name AS name FROM table_catalog WHERE NOT retired
), walks AS (
    SELECT database_name, table_name, [name] AS visited, authoritative, use_instead FROM nodes
    UNION ALL
    SELECT w.database_name, w.table_name, list_append(visited, n.name), n.authoritative, n.use_instead
    FROM walks w JOIN nodes n ON n.name = w.use_instead WHERE NOT w.authoritative AND n.name NOT IN visited
)
SELECT database_name, table_name,
    CASE WHEN authoritative THEN 'resolved' WHEN coalesce(use_instead, '') = '' THEN 'dangling_pointer'
         WHEN use_instead IN visited THEN 'loop' ELSE 'broken_pointer' END AS outcome,
    CASE WHEN authoritative THEN visited[-1] END AS resolved_table,
    CASE WHEN authoritative THEN len(visited) - 1 END::INTEGER AS hops
FROM walks QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY len(visited) DESC) = 1
