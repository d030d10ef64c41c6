-- uses: stored_rules, mirror_values
WITH rules AS (
    FROM stored_rules WHERE status != 'muted' AND metric = 'referential_integrity' AND dimension IS NOT NULL
), current AS (
    SELECT database_name || '.' || table_name AS name, texts
    FROM mirror_values
    WINDOW versions AS (PARTITION BY database_name, table_name, key ORDER BY row_version DESC)
    QUALIFY IF(versioned, rank() OVER versions = 1 AND bool_and(is_live) OVER versions, is_live)
), keys AS (
    SELECT name, dimension, list_distinct(list(texts[dimension])) AS found
    FROM current JOIN (SELECT DISTINCT unnest([table_a, table_b]) AS name, dimension FROM rules) USING (name)
    GROUP BY ALL
)
SELECT database_name, table_name, rule_id, table_b, coalesce(len(child.found), 0) AS child_keys,
    coalesce(len(parent.found), 0) AS parent_keys,
    len(list_distinct(coalesce(child.found, []) || coalesce(parent.found, []))) - parent_keys AS orphan_keys,
    CASE WHEN orphan_keys = 0 THEN 'ok' WHEN status = 'observe' THEN 'warn' ELSE 'fail' END AS verdict
FROM rules LEFT JOIN keys child ON child.name = table_a AND child.dimension = rules.dimension
LEFT JOIN keys parent ON parent.name = table_b AND parent.dimension = rules.dimension
