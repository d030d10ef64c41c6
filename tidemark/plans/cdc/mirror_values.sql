-- Every mirrored row with its table's settings, and with maps from column name to value as text, number and time.
WITH listed AS (
    SELECT *,
        ['platform', 'brand', 'channel', 'order_status', 'item_category', 'campaign_name', 'salesdate', 'report_date',
         'net_sales', 'remark'] AS text_names,
        [platform, brand, channel, order_status, item_category, campaign_name, salesdate, report_date, net_sales,
            remark]
            AS text_cells,
        ['order_id', 'line_no', 'customer_id', 'gross_sales', 'quantity'] AS number_names,
        [order_id::TEXT, line_no::TEXT, customer_id::TEXT, gross_sales::TEXT, quantity::TEXT] AS number_cells,
        ['postingdate', 'due_date', 'created_at', '_peerdb_synced_at'] AS time_names,
        [postingdate::TEXT, due_date::TEXT, timezone('UTC', created_at)::TEXT, timezone('UTC', _peerdb_synced_at)::TEXT]
            AS time_cells,
        [trim(cell, ' ') FOR cell IN text_cells] AS trimmed
    FROM mirror_rows
)
SELECT database_name, table_name, order_id, platform, net_sales, _peerdb_version AS row_version,
    _peerdb_synced_at AS synced_at, _peerdb_is_deleted IS DISTINCT FROM 1 AS is_live,
    map(text_names || number_names || time_names || ['is_return'],
        text_cells || number_cells || time_cells || [is_return::TEXT]) AS texts,
    map(text_names || number_names, [
        CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN t::DOUBLE END
        FOR t IN trimmed || number_cells]) AS numbers,
    map(text_names || time_names, [make_timestamptz(epoch_us(wall)) FOR wall IN [
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(t, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
             WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ')
             WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN try_strptime(t, '%d/%m/%Y')
             WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
             WHEN regexp_full_match(t, '\d{9,10}') THEN make_timestamp(t::BIGINT * 1000000) END
        FOR t IN trimmed] || [t::TIMESTAMP FOR t IN time_cells]]) AS times,
    event_date_column, times[event_date_column] AS event_time,
    event_date_column IS NULL OR event_time >= TIMESTAMPTZ '2023-01-31 00:00:00+00' AS is_recent,
    coalesce(requires_dedup AND len(dedup_key) > 0, false) AS keyed,
    keyed AND version_col IS NOT NULL AND delete_col IS NOT NULL AS versioned,
    [texts[name] FOR name IN dedup_key] AS key
FROM listed LEFT JOIN table_catalog USING (database_name, table_name)
