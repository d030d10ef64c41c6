-- uses: parsed_responses
-- omits: review_reason
WITH decisions AS (
    SELECT subject, doc, (doc ->> 'confidence')::DOUBLE AS confidence
    FROM parsed_responses
    WHERE kind = 'adjudication' AND http_status = 200 AND json_type(doc, '$.source_type') = 'VARCHAR'
        AND json_type(doc, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
), judged AS (
    SELECT *, CASE WHEN NOT retired AND review_status = 'needs_review' AND updated_by != 'human' THEN
        CASE WHEN confidence >= 0.75 THEN 'resolved' WHEN confidence < 0.75 THEN 'escalated'
            ELSE 'failed' END END AS outcome,
        coalesce(nullif(doc ->> '$.dedup_key[*]', []), dedup_key) AS new_key
    FROM table_catalog LEFT JOIN decisions ON subject = database_name || '.' || table_name
), settled AS (
    FROM judged WHERE outcome IS DISTINCT FROM 'resolved'
    UNION ALL
    SELECT * REPLACE (
        doc ->> 'source_type' AS source_type, coalesce((doc ->> 'requires_dedup')::BOOLEAN, false) AS requires_dedup,
        coalesce(nullif(doc ->> 'concept', ''), concept) AS concept,
        coalesce(nullif(doc ->> 'dedup_method', ''), dedup_method) AS dedup_method, new_key AS dedup_key,
        greatest(authority_confidence, confidence::DECIMAL(4, 3)) AS authority_confidence,
        IF(conflict_type = 'unresolved_dedup' AND coalesce(len(new_key), 0) = 0, conflict_type, 'none')
            AS conflict_type,
        'confirmed' AS review_status, 'resolver' AS updated_by)
    FROM judged WHERE outcome = 'resolved'
), elected AS (
    WITH table_catalog AS (SELECT * EXCLUDE (confidence) FROM settled) FROM (${elect_authority})
)
SELECT database_name, table_name, outcome, source_type, concept, requires_dedup, dedup_method,
    coalesce(array_to_string(dedup_key, ','), '') AS dedup_key, authority_confidence, e.review_status, e.conflict_type,
    updated_by, e.authoritative, e.use_instead
FROM settled JOIN elected e USING (database_name, table_name)
