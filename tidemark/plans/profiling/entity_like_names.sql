-- The column and variable names that stand for things which come and go, such as campaigns or SKUs.
SELECT DISTINCT name
FROM (
    SELECT unnest([v.column_name FOR v IN variables]) AS name FROM table_catalog
    UNION ALL SELECT unnest([s.variable FOR s IN segment_targets]) FROM table_catalog
)
WHERE regexp_matches(lower(name),
    'campaign|ad[ _]?group|keyword|search[ _]?term|portfolio|journey|report[ _]?name|creative')
    OR regexp_matches(lower(name), '(^|[ _])(sku|asin|mat|listing|merchant)([ _]?(code|id|no))?$')
