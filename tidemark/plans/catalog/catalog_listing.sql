-- uses: review_queue
SELECT database_name, table_name,
    row_number() OVER (ORDER BY concept NULLS LAST, source_type NULLS LAST, database_name, table_name) AS list_no,
    queue_no,
    concept, source_type, authoritative, use_instead, c.authority_confidence, c.review_status, c.conflict_type
FROM table_catalog c LEFT JOIN review_queue USING (database_name, table_name) WHERE NOT retired
