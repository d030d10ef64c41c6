WITH members AS (
    SELECT *, database_name || '.' || table_name AS name, updated_by = 'human' AND authoritative AS pinned,
        coalesce(authority_confidence, 0) AS confidence,
        lower(table_name) LIKE '%bi' OR lower(table_name) LIKE '%all' OR contains(lower(table_name), '_bi') AS mart
    FROM table_catalog WHERE NOT retired AND concept IS NOT NULL AND source_type IS NOT NULL
), elected AS (
    SELECT database_name, table_name, count(*) FILTER (pinned) OVER rivals AS pins,
        IF(pins > 0, first_value(name) OVER by_pin, first_value(name) OVER by_merit) AS winner,
        CASE WHEN pins > 1 THEN 'authority_collision' WHEN pins = 0 AND max(confidence) OVER rivals = 0
             THEN 'dangling_pointer' ELSE 'none' END AS conflict,
        name = winner AND conflict != 'dangling_pointer' AS wins, updated_by != 'resolver' AS takes_flags
    FROM members
    WINDOW rivals AS (PARTITION BY concept, coalesce(scope, ''), source_type),
        by_pin AS (rivals ORDER BY pinned DESC, table_name, database_name),
        by_merit AS (rivals ORDER BY confidence DESC, mart DESC, table_name DESC, database_name DESC)
    QUALIFY updated_by != 'human'
)
SELECT database_name, table_name, coalesce(wins, authoritative) AS authoritative,
    IF(wins, NULL, coalesce(winner, use_instead)) AS use_instead,
    IF(takes_flags AND conflict_type != 'unresolved_dedup', conflict, conflict_type) AS conflict_type,
    IF(takes_flags AND conflict != 'none', 'needs_review', review_status) AS review_status
FROM table_catalog LEFT JOIN elected USING (database_name, table_name)
