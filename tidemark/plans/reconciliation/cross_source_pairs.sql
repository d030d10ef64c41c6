WITH measures AS (
    SELECT concept, database_name || '.' || table_name AS name, v.column_name AS own,
        replace(lower(own), ' ', '_') AS measure
    FROM (SELECT *, unnest(variables) AS v, generate_subscripts(variables, 1) AS position FROM table_catalog)
    WHERE NOT retired AND lower(v.role) = 'measure' AND own != ''
    QUALIFY row_number() OVER (PARTITION BY name, measure ORDER BY position DESC) = 1
), pairs AS (
    SELECT concept, a.name AS table_a, a.own AS measure_a, b.name AS table_b, b.own AS measure_b
    FROM measures a JOIN measures b USING (concept, measure)
    WHERE a.name < b.name
    QUALIFY 1 = row_number() OVER (PARTITION BY table_a, table_b ORDER BY list_position(
        [contains(measure, word) FOR word IN ['net_sales', 'netsales', 'gross_sales', 'sales', 'amount']], true),
        measure)
)
SELECT concept, row_number() OVER (PARTITION BY concept ORDER BY table_a, table_b)::INTEGER AS pair_no,
    table_a, measure_a, table_b, measure_b
FROM pairs QUALIFY pair_no <= 20
