-- uses: describe_views, view_texts, table_inventory
-- omits: scope
-- Brackets are peeled from the inside. A subquery becomes a text of its own, and other brackets turn square.
WITH RECURSIVE peeled(database_name, table_name, rest, subqueries) AS (
    SELECT database_name, table_name, code, []::TEXT[] FROM view_texts
    UNION ALL
    SELECT database_name, table_name,
        IF(regexp_matches(rest, '(?i)\(\s*(select|with)\b[^()]*\)'),
            regexp_replace(rest, '(?i)\(\s*(select|with)\b[^()]*\)', ' ? ', 'g'),
            regexp_replace(rest, '\(([^()]*)\)', '[\1]', 'g')),
        subqueries || regexp_extract_all(rest, '(?i)\(\s*(select|with)\b[^()]*\)')
    FROM peeled WHERE regexp_matches(rest, '\([^()]*\)')
), selects AS (
    SELECT database_name, table_name,
        unnest(flatten([regexp_split_to_array(part, '(?i)\bselect\b') FOR part IN subqueries || [rest]])) AS part
    FROM peeled WHERE NOT regexp_matches(rest, '\([^()]*\)')
), clauses AS (
    SELECT database_name, table_name,
        regexp_replace(part, '(?i)\b(from|join|on|using|where|group|having|order|union)\b', ';\1', 'g') AS marked,
        replace(array_to_string(regexp_extract_all(marked, '(?i);on\b[^;]*'), ' '), '`', '') AS conditions,
        regexp_extract_all(array_to_string(regexp_extract_all(marked, '(?i);using\s*\[[^]]*'), ' '), '[[,\s`](\w+)', 1)
            AS shared,
        unnest(regexp_extract_all(marked, '(?i);(?:from|join)\s+([`\pL_][^;]*)', 1)) AS item
    FROM selects
), named AS (
    SELECT *, replace(regexp_extract(item, '^(?:`[^`]*`|[\pL\pN_.])+'), '`', '') AS name,
        IF(contains(name, '.'), '', database_name || '.') || name AS source,
        regexp_extract(item, '(?i)^(?:`[^`]*`|[\pL\pN_.])+\s+(?:final\s+)?(?:as\s+)?`?(\w+)', 1) AS alias
    FROM clauses
), links AS (
    SELECT database_name, table_name, source, unnest(coalesce(shared, []) || coalesce([
        parts[-1] FOR parts IN [string_split(used, '.') FOR used IN regexp_extract_all(conditions, '[\w.]+\.\w+')]
        IF parts[-2] IN (alias, string_split(name, '.')[-1])
    ], [])) AS on_column
    FROM named
), listed AS (
    SELECT database_name, table_name,
        array_to_string(list_sort(list(DISTINCT source || ':' || coalesce(on_column, ''))), '|') AS entries
    FROM (SELECT database_name, table_name, unnest(sources) AS source FROM view_texts)
    LEFT JOIN links USING (database_name, table_name, source) GROUP BY ALL
)
SELECT database_name, table_name,
    CASE WHEN d.grain IS NULL THEN 'no_definition' WHEN coalesce(column_count, 0) = 0 THEN 'skipped'
         WHEN updated_by = 'human' THEN 'pinned' ELSE 'classified' END AS outcome,
    d.grain, d.requires_dedup,
    IF(d.grain IS NULL, NULL, outcome = 'classified' AND coalesce(c.requires_dedup != d.requires_dedup, false))
        AS dedup_corrected,
    IF(d.grain IS NULL, NULL, coalesce(entries, '')) AS relationships
FROM describe_views d FULL JOIN (FROM table_inventory WHERE is_view) USING (database_name, table_name)
LEFT JOIN table_catalog c USING (database_name, table_name) LEFT JOIN listed USING (database_name, table_name)
