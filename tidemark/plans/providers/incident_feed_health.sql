-- uses: parsed_responses
WITH feeds AS (
    SELECT *, CASE WHEN http_status < 400 AND json_type(doc) = 'ARRAY'
                   THEN [i FOR i IN json_extract(doc, '$[*]') IF (i ->> 'end') IS NULL] END AS active
    FROM parsed_responses WHERE kind = 'incident_feed'
)
SELECT response_id, subject AS provider, fetched_at AS polled_at,
    CASE WHEN active IS NULL THEN 'unknown' WHEN len(active) = 0 THEN 'operational'
         WHEN list_contains([i ->> '$.most_recent_update.status' FOR i IN active], 'SERVICE_UNAVAILABLE')
         THEN 'major_outage' ELSE 'partial_outage' END AS overall_status,
    len(active)::INTEGER AS active_incidents,
    coalesce(array_to_string(list_sort(list_distinct(flatten(
        [i ->> '$.affected_products[*].title' FOR i IN active]))), '|'), '') AS affected
FROM feeds
