-- uses: listing_pages, listed_items
WITH sightings AS (
    SELECT *, item ->> 'name' AS service_name,
        item ->> 'platform' AS platform FROM listed_items WHERE kind = 'run_listing'
    UNION ALL
    SELECT *, coalesce(nullif(item ->> '$.tags.Name', ''), item ->> 'instance_id'), 'host'
    FROM listed_items WHERE kind = 'instance_listing' AND (item ->> 'state') = 'running'
), known AS (
    SELECT service_name, platform, region, active, NULL::TIMESTAMPTZ AS added_at FROM service_registry
    UNION ALL
    SELECT service_name, platform, region, kind = 'run_listing', fetched_at
    FROM sightings ANTI JOIN service_registry USING (service_name)
    WHERE service_name != '' AND NOT (kind = 'run_listing' AND starts_with(service_name, 'monitor-'))
    QUALIFY row_number() OVER (PARTITION BY service_name ORDER BY fetched_at, response_id, position) = 1
), vanished AS (
    SELECT DISTINCT k.service_name, true AS gone
    FROM known k JOIN (SELECT DISTINCT kind,
        fetched_at FROM listing_pages WHERE complete AND kind = 'run_listing') sweep
        ON sweep.fetched_at >= coalesce(k.added_at, '-infinity')
    ANTI JOIN sightings s ON (s.service_name, s.kind, s.fetched_at) = (k.service_name, sweep.kind, sweep.fetched_at)
    WHERE k.active AND k.platform IN ('service', 'job')
)
SELECT service_name, platform, region, active AND gone IS NULL AS active,
    CASE WHEN added_at IS NOT NULL THEN 'added' WHEN gone THEN 'deactivated' ELSE 'kept' END AS change_type
FROM known LEFT JOIN vanished USING (service_name)
