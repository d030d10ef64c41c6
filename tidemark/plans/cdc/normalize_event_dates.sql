-- uses: mirror_values
SELECT database_name, table_name, order_id, is_live, event_time FROM mirror_values WHERE event_date_column IS NOT NULL
