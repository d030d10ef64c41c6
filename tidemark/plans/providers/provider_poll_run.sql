-- uses: status_page_health, incident_feed_health, account_probe_health
SELECT provider, polled_at, overall_status, coalesce(affected, '') AS affected,
    count(*) OVER (PARTITION BY provider) polls
FROM (FROM status_page_health UNION ALL BY NAME FROM incident_feed_health UNION ALL BY NAME FROM account_probe_health)
QUALIFY row_number() OVER (PARTITION BY provider ORDER BY polled_at DESC, response_id DESC) = 1
