-- uses: elect_authority, mirror_values
WITH resolved AS (
    SELECT concept, coalesce(scope, '') AS scope, source_type, count(*) FILTER (e.authoritative) AS authorities,
        IF(authorities = 1, max(database_name || '.' || table_name) FILTER (e.authoritative), NULL) AS source_table,
        CASE WHEN authorities = 0 THEN 'authority_gap' WHEN authorities > 1 THEN 'authority_collision' ELSE coalesce(
            max(e.conflict_type) FILTER (e.authoritative AND e.conflict_type != 'none'),
            max(e.review_status) FILTER (e.authoritative AND e.review_status = 'needs_review'), 'ready') END AS outcome
    FROM table_catalog JOIN elect_authority e USING (database_name, table_name)
    WHERE NOT retired AND concept IS NOT NULL AND source_type IS NOT NULL GROUP BY 1, 2, 3
), standing AS (
    SELECT database_name || '.' || table_name AS name, timezone('UTC', event_time)::DATE AS event_day,
        numbers['net_sales']::DECIMAL(38, 10) AS amount
    FROM mirror_values
    QUALIFY is_live AND (NOT keyed OR 1 = row_number() OVER (
        PARTITION BY database_name, table_name, key
        ORDER BY row_version DESC, is_live, synced_at DESC, net_sales DESC, platform DESC, event_time DESC))
)
SELECT concept, scope, source_type, event_day, outcome, source_table,
    IF(outcome = 'ready', count(name), NULL) AS row_count,
    IF(outcome = 'ready', coalesce(sum(amount), 0)::DOUBLE, NULL) AS net_sales_sum
FROM resolved LEFT JOIN standing ON name = IF(outcome = 'ready', source_table, NULL)
GROUP BY concept, scope, source_type, event_day, outcome, source_table
