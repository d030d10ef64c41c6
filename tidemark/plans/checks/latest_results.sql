-- The newest result of each check of each target, with its evidence as `doc` where that is valid JSON.
SELECT * REPLACE (coalesce(variable, '') AS variable), CASE WHEN json_valid(observed) THEN observed::JSON END AS doc
FROM check_results
QUALIFY 1 = row_number() OVER (
    PARTITION BY database_name, table_name, coalesce(variable, ''), check_type ORDER BY run_ts DESC, result_id DESC)
