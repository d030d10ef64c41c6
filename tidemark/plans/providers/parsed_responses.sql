-- The recorded calls, with the body as `doc` where it is valid JSON.
SELECT *, CASE WHEN json_valid(body)
    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[}\]]')
               THEN body::JSON END AS doc
FROM api_responses
