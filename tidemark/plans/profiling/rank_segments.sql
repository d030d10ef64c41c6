-- uses: inventory_columns, segment_profile
WITH proposed AS (
    FROM (
        SELECT database_name, table_name, unnest(variables, recursive := true), false AS added,
            generate_subscripts(variables, 1) AS position
        FROM table_catalog
    ) SEMI JOIN inventory_columns USING (database_name, table_name, column_name)
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name, column_name ORDER BY position) = 1
), listed AS (
    FROM proposed
    UNION ALL
    SELECT database_name, table_name, column_name, 'segment', true, position
    FROM inventory_columns SEMI JOIN table_catalog USING (database_name, table_name)
    SEMI JOIN segment_profile USING (database_name, table_name, column_name)
    ANTI JOIN proposed USING (database_name, table_name, column_name)
), scored AS (
    SELECT *, coalesce(
        list_position([contains(lower(column_name), word) FOR word IN
            ['platform', 'brand', 'channel', 'marketplace', 'region', 'store', 'division', 'currency']], true) - 1,
        IF(regexp_matches(lower(column_name), 'type|status|flag|is_|mmm'), 90, 50))::INTEGER AS score
    FROM listed WHERE NOT added OR score < 8
)
SELECT database_name, table_name, column_name, role, added, score,
    row_number() OVER (per_table ORDER BY score, added, position)::INTEGER AS rank_no
FROM scored
WINDOW per_table AS (PARTITION BY database_name, table_name)
QUALIFY score != 90 OR min(score) OVER per_table = 90
