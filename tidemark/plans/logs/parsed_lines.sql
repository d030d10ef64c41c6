-- Every log line once, with its raw columns beside the clean ones.
WITH once AS (
    SELECT DISTINCT ON (log_id) *, CASE WHEN json_valid(json_payload) THEN json_payload END AS payload,
        regexp_replace(regexp_replace(http_request.url, '(?s)[?#].*', ''), '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', '')
            AS path,
        trim(regexp_replace(http_request.latency, 's$', '')) AS seconds
    FROM log_entries
)
SELECT * EXCLUDE (payload, path, seconds),
    coalesce(severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'), false) AS is_severe,
    CASE WHEN http_request.status > 0 THEN 'request'
         WHEN http_request.status IS NULL AND is_severe THEN 'app_error' ELSE 'other' END AS line_type,
    left(coalesce(
        CASE WHEN json_type(payload, '$.message') = 'VARCHAR' THEN nullif(payload ->> '$.message', '') END,
        CASE WHEN json_type(payload, '$.msg') = 'VARCHAR' THEN nullif(payload ->> '$.msg', '') END,
        CASE WHEN json_type(payload, '$.status.message') = 'VARCHAR'
            THEN nullif(payload ->> '$.status.message', '') END,
        json_payload, text_payload, ''), 4000) AS message,
    CASE WHEN line_type = 'request' THEN http_request.status END AS status,
    CASE WHEN line_type = 'request' THEN array_to_string([
        CASE WHEN regexp_full_match(piece, '[0-9]+|[0-9A-Za-z]{20,}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
             THEN '{id}' ELSE piece END
        FOR piece IN string_split(coalesce(nullif(path, ''), '/'), '/')], '/') END AS endpoint,
    CASE WHEN line_type != 'request' THEN NULL
         WHEN regexp_full_match(seconds, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN seconds::DOUBLE
         ELSE 0 END AS latency_s
FROM once
