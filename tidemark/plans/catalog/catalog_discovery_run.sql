-- uses: catalog_changes, annotation_agreement, judged_annotations, structure_hashes, table_inventory
WITH annotated AS (
    SELECT database_name, table_name, doc ->> 'concept' AS concept, doc ->> 'scope' AS scope, source_type,
        (doc ->> 'authority_confidence')::DECIMAL(4, 3) AS authority_confidence,
        (doc ->> 'is_static')::BOOLEAN AS is_static,
        coalesce((doc ->> 'requires_dedup')::BOOLEAN, false) OR contains(engine, 'Replacing') AS requires_dedup,
        doc ->> 'event_date_column' AS event_date_column, current_hash AS structure_hash, '3' AS classifier_version,
        review_status, (doc -> 'dedup_key')::TEXT[] AS dedup_key, NULL::TEXT AS version_col, NULL::TEXT AS delete_col,
        IF(requires_dedup AND coalesce(len(dedup_key), 0) = 0 AND NOT is_view, 'unresolved_dedup', 'none')
            AS conflict_type
    FROM annotation_agreement JOIN judged_annotations USING (response_id)
    JOIN catalog_changes USING (database_name, table_name) JOIN table_inventory USING (database_name, table_name)
    JOIN structure_hashes USING (database_name, table_name)
    WHERE change_type IN ('new', 'changed')
), picked AS (
    WITH table_catalog AS (FROM annotated) FROM (${pick_event_date})
), upserted AS (
    SELECT a.* REPLACE (picked_column AS event_date_column), false AS authoritative, false AS retired,
        coalesce(updated_by, 'llm') AS updated_by
    FROM annotated a JOIN picked USING (database_name, table_name) LEFT JOIN table_catalog
        USING (database_name, table_name)
    WHERE updated_by IS DISTINCT FROM 'human'
), merged AS (
    FROM upserted
    UNION ALL BY NAME
    SELECT c.* REPLACE (c.retired OR retire_entry AS retired,
        coalesce(a.structure_hash, c.structure_hash) AS structure_hash,
                        coalesce(a.classifier_version, c.classifier_version) AS classifier_version)
    FROM table_catalog c ANTI JOIN upserted USING (database_name, table_name)
    JOIN catalog_changes USING (database_name, table_name) LEFT JOIN annotated a USING (database_name, table_name)
), elected AS (
    WITH table_catalog AS (FROM merged) FROM (${elect_authority})
)
SELECT database_name, table_name, concept, scope, source_type, authority_confidence, is_static, requires_dedup,
    event_date_column, structure_hash, classifier_version, e.review_status, e.conflict_type, e.authoritative,
    e.use_instead,
    updated_by, retired
FROM merged JOIN elected e USING (database_name, table_name)
