-- uses: view_texts
-- omits: scope
-- By patterns alone: a clause is taken to end at the next clause keyword, even that of a subquery.
WITH cut AS (
    SELECT *,
        regexp_replace(replace(code, '`', ''), '(?i)\b(select|from|join|on|using|where|group|having|order|union)\b',
            ';\1 ', 'g') AS marked,
        [[lower(regexp_extract(clause, '^\w+'))] || [
            name FOR name IN regexp_extract_all(clause, '\b[\pL_][\pL\pN_]*[.(]?')[2:]
            IF name[-1] NOT IN ('.', '(')
                AND lower(name) NOT IN ('and', 'or', 'not', 'in', 'is', 'null', 'by', 'left', 'inner', 'true', 'false')
        ] FOR clause IN string_split(regexp_replace(marked, '(?i)\)\s*(,\s*\w+\s+)?as\b[^;]*', '', 'g'), ';')]
            AS clauses,
        regexp_extract(marked, '(?i);group\s+by([^();]*)(;(having|order)[^;]*)*$', 1) AS last_grouping
    FROM view_texts
)
SELECT database_name, table_name,
    IF(regexp_matches(marked, '(?i);union '), '', regexp_replace(last_grouping, '\w+\.|\s', '', 'g')) AS grain,
    coalesce(array_to_string(list_sort(list_distinct([
        name FOR name IN flatten([c[2:] FOR c IN clauses IF c[1] = 'where'])
        IF NOT regexp_matches(lower(name), '^(_peerdb|_sign|_ver|__)')
    ])), ','), '') AS scope_columns,
    coalesce(array_to_string(list_sort(list_distinct(
        flatten([c[2:] FOR c IN clauses IF c[1] IN ('on', 'using')])
    )), ','), '') AS join_columns,
    NOT regexp_matches(marked, '(?i)\bfinal\b|\bargmax\s*\(|;group |;(where|having|on) [^;]*_peerdb_is_deleted')
        AND EXISTS (
            FROM warehouse_tables w
            WHERE contains(engine, 'Replacing') AND list_contains(sources, w.database_name || '.' || w.table_name)
        ) AS requires_dedup
FROM cut
