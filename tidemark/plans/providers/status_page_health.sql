-- uses: parsed_responses
WITH pages AS (
    SELECT *, CASE WHEN http_status < 400 AND json_type(doc) = 'OBJECT' THEN doc END AS page
    FROM parsed_responses WHERE kind = 'status_page'
)
SELECT response_id, subject AS provider, fetched_at AS polled_at,
    CASE page ->> '$.status.indicator' WHEN 'none' THEN 'operational' WHEN 'minor' THEN 'degraded'
        WHEN 'major' THEN 'partial_outage' WHEN 'critical' THEN 'major_outage' ELSE 'unknown' END AS overall_status,
    CASE WHEN overall_status = 'operational' THEN '' ELSE coalesce(array_to_string([
        c ->> 'name' FOR c IN json_extract(page, '$.components[*]') IF (c ->> 'status') IS DISTINCT FROM 'operational'
    ], '|'), '') END AS affected
FROM pages
