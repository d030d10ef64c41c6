-- uses: catalog_details, mirror_values
WITH links AS (
    SELECT DISTINCT database_name, table_name, regexp_extract(link, '(?s)^(.*):', 1) AS to_table,
        regexp_extract(link, '[^:]*$') AS on_column
    FROM (SELECT *, unnest(string_split(relationships, '|')) AS link FROM catalog_details) WHERE link != ''
), listed AS (
    SELECT database_name, table_name, database_name || '.' || table_name AS name,
        unnest([c.column_name FOR c IN column_list]) AS on_column
    FROM warehouse_tables
), cells AS (
    SELECT name, on_column, texts[on_column] AS cell, row_number() OVER () AS row_no
    FROM mirror_values JOIN listed USING (database_name, table_name) WHERE on_column IN (SELECT on_column FROM links)
    QUALIFY is_live AND cell IS NOT NULL AND (NOT keyed OR 1 = row_number() OVER (
        PARTITION BY name, on_column, key
        ORDER BY row_version DESC, is_live, synced_at DESC, net_sales DESC, platform DESC,
            IF(on_column IN ('order_id', 'line_no', 'customer_id', 'gross_sales', 'quantity'), numbers[on_column], 0)
                DESC, cell DESC))
), measured AS (
    SELECT l.*, count(DISTINCT child.row_no) AS child_rows,
        count(DISTINCT child.row_no) FILTER (parent.row_no IS NOT NULL) AS matched_rows,
        count(parent.row_no) AS joined_rows
    FROM links l JOIN listed own USING (database_name, table_name, on_column)
    JOIN listed other ON other.name = l.to_table AND other.on_column = l.on_column
    LEFT JOIN cells child ON child.name = own.name AND child.on_column = l.on_column
    LEFT JOIN cells parent ON parent.name = l.to_table AND parent.on_column = l.on_column AND parent.cell = child.cell
    GROUP BY ALL
)
SELECT database_name, table_name, to_table, on_column,
    coalesce(len([
        r FOR r IN recon_rules
        IF r.metric = 'referential_integrity' AND r.table_b = to_table AND r.dimension = on_column
    ]), 0) = 0 AS new_rule,
    child_rows, matched_rows, joined_rows,
    CASE WHEN child_rows IS NULL THEN 'broken' WHEN child_rows = 0 THEN 'empty'
         WHEN joined_rows > matched_rows THEN 'multiplies' WHEN matched_rows < child_rows THEN 'loses'
         ELSE 'safe' END AS verdict
FROM links LEFT JOIN measured USING (database_name, table_name, to_table, on_column)
LEFT JOIN table_catalog USING (database_name, table_name)
