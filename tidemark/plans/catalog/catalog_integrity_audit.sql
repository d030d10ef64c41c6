WITH listed AS (
    SELECT database_name || '.' || table_name AS name, engine, [c.column_name FOR c IN column_list] AS names
    FROM warehouse_tables
), entries AS (
    SELECT *, database_name || '.' || table_name AS name,
        IF(concept IS NULL OR source_type IS NULL, NULL,
           count(*) FILTER (authoritative) OVER (PARTITION BY concept, coalesce(scope, ''), source_type)) AS authorities
    FROM table_catalog WHERE NOT retired
), findings AS (
    SELECT name, 'authority_gap' AS found, '' AS detail FROM entries WHERE authorities = 0
    UNION SELECT name, 'authority_collision', '' FROM entries WHERE authorities > 1 AND authoritative
    UNION SELECT name, 'dangling_pointer', '' FROM entries WHERE NOT authoritative AND coalesce(use_instead, '') = ''
    UNION SELECT name, 'broken_pointer', use_instead FROM entries
        WHERE use_instead != ''
            AND use_instead NOT IN (SELECT name FROM entries JOIN listed USING (name) WHERE authoritative)
    UNION SELECT name, 'unresolved_dedup', '' FROM entries JOIN listed USING (name)
        WHERE contains(engine, 'Replacing') AND coalesce(len(dedup_key), 0) = 0
    UNION SELECT r.name, 'broken_join', to_table || ':' || on_column
        FROM (SELECT name, unnest(relationships, recursive := true) FROM entries) r
        LEFT JOIN listed a ON a.name = r.name LEFT JOIN listed b ON b.name = to_table
        WHERE to_table != '' AND on_column != ''
            AND (list_contains(a.names, on_column) AND list_contains(b.names, on_column)) IS NOT TRUE
)
SELECT database_name, table_name, found AS conflict_type, detail, found = entries.conflict_type AS already_flagged
FROM findings JOIN entries USING (name)
