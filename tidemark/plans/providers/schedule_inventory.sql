-- uses: listing_pages, listed_items
WITH newest AS (
    SELECT *, item ->> 'name' AS scheduler_name, nullif(item ->> 'uri', '') AS uri,
        nullif(item ->> 'topic', '') AS topic,
        nullif(regexp_extract(uri, '/jobs/([^/:]+):run$', 1), '') AS job
    FROM listed_items WHERE kind = 'scheduler_listing' AND scheduler_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scheduler_name ORDER BY fetched_at DESC, response_id DESC,
        position DESC) = 1
)
SELECT scheduler_name, region, item ->> 'schedule' AS cron, nullif(item ->> 'time_zone', '') AS time_zone,
    item ->> 'state' AS state,
    CASE WHEN uri IS NOT NULL THEN IF(job IS NULL, 'http', 'job') WHEN topic IS NOT NULL THEN 'pubsub'
         WHEN (item ->> 'relative_uri') != '' THEN 'app_engine' END AS target_type,
    CASE target_type WHEN 'job' THEN job WHEN 'pubsub' THEN string_split(topic, '/')[-1] END AS target_name,
    try_cast(item ->> 'last_attempt_time' AS TIMESTAMPTZ) AS last_attempt_at,
    CASE WHEN (item ->> 'last_attempt_time') IS NULL THEN 'never run'
         WHEN coalesce(item ->> 'status_code', '0') = '0' THEN 'ok'
         ELSE 'error (code ' || (item ->> 'status_code') || ')' END AS last_attempt_status,
    fetched_at AS checked_at,
    NOT EXISTS (FROM listing_pages p WHERE p.kind = n.kind AND p.complete AND p.fetched_at > n.fetched_at) AS active
FROM newest n
