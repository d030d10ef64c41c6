-- uses: parsed_responses
WITH applied AS (
    SELECT *, doc ->> 'action' AS action, doc ->> 'value' AS value
    FROM parsed_responses
    WHERE kind = 'catalog_edit' AND http_status = 200
        AND (action = 'confirm' OR json_type(doc, '$.value') = CASE action WHEN 'static' THEN 'BOOLEAN'
                                                                         WHEN 'event_date' THEN 'VARCHAR' END)
), per_table AS (
    SELECT subject, count(*) AS edits, bool_or(action = 'confirm') AS confirmed,
        last(value ORDER BY fetched_at, response_id) FILTER (action = 'static') AS static,
        last(value ORDER BY fetched_at, response_id) FILTER (action = 'event_date') AS event_date
    FROM applied GROUP BY ALL
)
SELECT database_name, table_name, IF(confirmed, 'confirmed', review_status) AS review_status,
    IF(confirmed, NULL, review_reason) AS review_reason, IF(confirmed, 'none', conflict_type) AS conflict_type,
    coalesce(static::BOOLEAN, is_static) AS is_static, coalesce(event_date, event_date_column) AS event_date_column,
    IF(edits > 0, 'human', updated_by) AS updated_by, coalesce(edits, 0) AS edits
FROM table_catalog LEFT JOIN per_table ON subject = database_name || '.' || table_name
