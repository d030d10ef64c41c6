-- Every annotation with its repaired body as `doc` and the first requirement that it fails.
WITH unfenced AS (
    SELECT *, regexp_replace(trim(body, E' \t\r\n'), '(?s)^```(?:json)?(.*)```$', '\1') AS text
    FROM api_responses WHERE kind IN ('annotation', 'second_annotation')
), parsed AS (
    -- DuckDB's JSON reader accepts trailing commas as it is.
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc,
        replace(lower(trim(coalesce(doc ->> 'dedup_method', ''), E' \t\r\n')), '_', '') AS spelled,
        CASE WHEN contains(spelled, 'final') THEN 'final' WHEN regexp_matches(spelled, 'argmax|replacing|version')
             THEN 'argmax' WHEN spelled IN ('', 'none', 'null', 'n/a', 'no') THEN 'none' END AS method
    FROM unfenced
)
SELECT response_id, kind, subject, fetched_at, doc, method, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'call'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
    WHEN NOT list_has_all(json_keys(doc), [
        'description', 'summary', 'grain', 'concept', 'source_type', 'variables', 'monitor_frequency_weeks',
        'expected_cadence_weeks', 'requires_dedup', 'dedup_method', 'dedup_key', 'authority_confidence', 'is_static'
    ]) THEN 'missing'
    WHEN NOT coalesce(list_bool_and([
            coalesce(json_type(doc, '$.description.' || k) = 'VARCHAR'
                     AND regexp_matches(doc ->> ('$.description.' || k), '\S'), false)
            FOR k IN ['what_it_is', 'purpose', 'when_to_use', 'when_not_to_use']])
        AND json_array_length(doc, '$.description.key_facts') > 0
        AND json_type(doc, '$.description.computable_metrics') = 'ARRAY'
        AND json_type(doc, '$.description.not_computable') = 'ARRAY', false) THEN 'description'
    WHEN json_type(doc, '$.variables') != 'ARRAY' THEN 'variables'
    WHEN method IS NULL THEN 'dedup_method'
    WHEN coalesce((doc -> 'monitor_frequency_weeks')::TEXT NOT IN ('1', '2', '3', '4'), true) THEN 'frequency'
    WHEN NOT coalesce(try_cast((doc -> 'expected_cadence_weeks')::TEXT AS DOUBLE) BETWEEN 0.001 AND 8, false)
        THEN 'cadence'
    WHEN json_type(doc, '$.is_static') != 'BOOLEAN' THEN 'is_static'
    WHEN json_type(doc, '$.event_date_column') NOT IN ('NULL', 'VARCHAR') THEN 'event_date_column'
END AS reason
FROM parsed
