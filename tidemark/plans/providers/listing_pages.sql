-- Listing pages with their items, null if a page cannot be read, and whether their sweep is complete.
-- uses: parsed_responses
SELECT kind, fetched_at, response_id, subject AS region,
    CASE WHEN http_status = 200 AND json_type(doc, '$.items') = 'ARRAY'
        THEN json_extract(doc, '$.items[*]') END AS items,
    bool_and(items IS NOT NULL) OVER (PARTITION BY kind, fetched_at) AS complete
FROM parsed_responses WHERE kind IN ('run_listing', 'instance_listing', 'scheduler_listing')
