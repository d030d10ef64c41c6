-- uses: table_inventory, inventory_columns, date_profile
WITH columns AS (
    SELECT *, max_date >= '2000-01-01' AND future_count < date_count / 2 AS valid,
        list_position(['salesdate', 'postingdate', 'invoicedate', 'transactiondate', 'orderdate', 'documentdate',
                       'billdate', 'eventdate', 'shipdate', 'deliverydate'], lowered) AS priority,
        ends_with(lowered, 'date')
            AND NOT regexp_matches(lowered, '^(_peerdb|created|updated|modified|synced|inserted)')
            AS by_ending
    FROM inventory_columns LEFT JOIN date_profile USING (database_name, table_name, column_name)
)
SELECT database_name, table_name, event_date_column AS proposal,
    CASE WHEN is_static THEN NULL ELSE coalesce(
        max(column_name) FILTER (column_name = event_date_column AND NOT is_technical AND coalesce(valid, true)),
        first(column_name ORDER BY priority, position DESC) FILTER (priority IS NOT NULL AND valid),
        CASE WHEN count(priority) = 0 AND count(*) FILTER (by_ending) = 1
             THEN max(column_name) FILTER (by_ending AND valid) END) END AS picked_column
FROM table_inventory LEFT JOIN table_catalog USING (database_name, table_name)
LEFT JOIN columns USING (database_name, table_name)
GROUP BY database_name, table_name, event_date_column, is_static
