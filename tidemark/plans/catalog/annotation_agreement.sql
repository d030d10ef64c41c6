-- uses: judged_annotations, table_inventory
WITH newest AS (
    SELECT *, doc ->> 'source_type' AS source, coalesce((doc ->> 'requires_dedup')::BOOLEAN, false) AS dedup,
        IF(source IN ('finance', 'warehouse_ops'), 'erp', source) AS family
    FROM judged_annotations WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY kind, subject ORDER BY fetched_at DESC, response_id DESC) = 1
), named AS (
    SELECT *, database_name || '.' || table_name AS subject, lower(table_name) AS t, CASE
        WHEN starts_with(table_name, 'BC_') OR contains(t, 'salesinvoice') OR lower(database_name) = 'finance'
            THEN 'erp'
        WHEN regexp_matches(t, 'meta_insight|google_ads|performance_marketing') THEN 'perf_marketing'
        WHEN regexp_matches(t, 'ga4|shopflo|web_analytics|scraper') THEN 'web_analytics'
        WHEN ends_with(t, '_reference') OR ends_with(t, '_lookup') OR contains(t, 'pincode') THEN 'reference'
        WHEN regexp_matches(t, 'order|inventory|product') THEN 'sales_channel' END AS named_type
    FROM table_inventory
)
SELECT database_name, table_name, a.response_id, coalesce(named_type, a.source) AS source_type,
    named_type IS NOT NULL AS by_name,
    b.doc IS NULL OR (a.dedup = b.dedup AND (by_name OR a.family IS NOT DISTINCT FROM b.family)) AS agreed,
    IF(agreed AND (a.doc ->> 'authority_confidence')::DOUBLE >= 0.8, 'confirmed', 'needs_review') AS review_status
FROM named JOIN (FROM newest WHERE kind = 'annotation') a USING (subject)
LEFT JOIN (FROM newest WHERE kind = 'second_annotation') b USING (subject)
