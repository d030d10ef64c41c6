SELECT database_name, table_name,
    row_number() OVER (ORDER BY review_status != 'needs_review', authority_confidence NULLS FIRST, database_name,
        table_name)
        AS queue_no,
    authority_confidence, review_status, conflict_type, review_reason
FROM table_catalog
WHERE NOT retired AND (review_status = 'needs_review'
    OR conflict_type IN ('dangling_pointer', 'broken_pointer', 'unresolved_dedup', 'broken_join'))
