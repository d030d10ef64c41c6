WITH writes AS (
    SELECT c.database_name, c.table_name, watch, count(m.table_name) AS row_count, max(_peerdb_synced_at) AS newest,
        count(DISTINCT timezone('UTC', _peerdb_synced_at)::DATE)
            FILTER (_peerdb_synced_at >= TIMESTAMPTZ '2024-01-10 00:00:00+00') AS active_days
    FROM table_catalog c LEFT JOIN mirror_rows m USING (database_name, table_name) WHERE watch.active GROUP BY ALL
)
SELECT database_name, table_name, CASE WHEN year(timezone('UTC', newest)) >= 1971 THEN newest END AS last_write_at,
    row_count, active_days,
    greatest(watch.cadence_minutes, CASE WHEN watch.auto_discovered AND active_days BETWEEN 2 AND 9 THEN 10080 END)
        AS cadence_minutes,
    CASE WHEN last_write_at + to_minutes(cadence_minutes) >= TIMESTAMPTZ '2024-01-31 00:00:00+00' THEN 'fresh'
         WHEN last_write_at + to_minutes(3 * cadence_minutes) >= TIMESTAMPTZ '2024-01-31 00:00:00+00' THEN 'stale'
         ELSE 'dead' END AS freshness_status
FROM writes
