-- uses: rank_segments, entity_like_names, mirror_values
WITH counted AS (
    SELECT database_name, table_name, rank_no, column_name, count(DISTINCT texts[column_name]) AS distinct_count
    FROM rank_segments JOIN mirror_values USING (database_name, table_name)
    WHERE is_live AND is_recent AND lower(role) = 'segment' AND column_name NOT IN (FROM entity_like_names)
        AND NOT regexp_matches(lower(column_name), '^(_peerdb|_sign|_ver|__|doc_)|categor|^id$|(_id|_no|entryno)$')
    GROUP BY ALL HAVING distinct_count BETWEEN 3 AND 65
)
SELECT database_name, table_name,
    row_number() OVER (PARTITION BY database_name, table_name ORDER BY rank_no)::INTEGER AS segment_no,
    column_name, distinct_count
FROM counted QUALIFY segment_no <= 3
