-- A database's next rollup is the first day that sees three incidents opened since its last one.
-- uses: incident_lifecycle
WITH RECURSIVE dated AS (
    SELECT *, timezone('UTC', opened_at)::DATE AS opened_on, timezone('UTC', resolved_at)::DATE AS resolved_on
    FROM incident_lifecycle WHERE variable = ''
), seen AS (
    FROM (SELECT DISTINCT database_name, opened_on AS day FROM dated) JOIN dated USING (database_name)
    WHERE opened_on <= day AND coalesce(resolved_on > day, true)
), rollups AS (
    SELECT DISTINCT database_name, DATE '0001-01-01' AS previous, DATE '0001-01-01' AS attached_on FROM dated
    UNION ALL
    SELECT database_name, attached_on, min(day)
    FROM (
        SELECT database_name, attached_on, day FROM rollups JOIN seen USING (database_name)
        WHERE opened_on > attached_on GROUP BY ALL HAVING count(*) >= 3
    )
    GROUP BY ALL
)
SELECT opened_result_id, database_name, table_name, attached_on, min(attached_on) OVER family AS parent_opened_on,
    count(*) OVER family AS rolled_up_children, count(*) FILTER (resolved_at IS NULL) OVER family AS open_children
FROM rollups JOIN seen USING (database_name)
WHERE day = attached_on AND opened_on > previous
WINDOW family AS (PARTITION BY database_name)
