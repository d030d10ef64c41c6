-- uses: stored_rules, tracked_segments, latest_results, incident_lifecycle
SELECT (SELECT count(*) FROM table_catalog WHERE NOT retired) AS tables_total,
    (SELECT count(*) FROM table_catalog WHERE NOT retired AND review_status = 'needs_review') AS needs_review,
    (SELECT count(*) FROM stored_rules WHERE status = 'active') AS active_rules,
    (SELECT count(*) FROM table_catalog WHERE target_status = 'active') + (SELECT count(*) FROM tracked_segments)
        AS active_targets,
    count(*) AS tables_checked, count(*) FILTER ((doc ->> 'sub_status') = 'fresh') AS tables_fresh,
    count(*) FILTER ((doc ->> '$.sync.sub_status') IN ('stale', 'dead')) AS sync_late,
    count(*) FILTER ((doc ->> '$.data.sub_status') IN ('stale', 'dead')) AS data_late,
    (SELECT count(*) FROM incident_lifecycle WHERE resolved_at IS NULL) AS open_incidents
FROM latest_results WHERE check_type = 'freshness' AND variable = ''
