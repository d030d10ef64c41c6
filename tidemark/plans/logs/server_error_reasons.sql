-- The reason of every server error in the week.
-- uses: week_of_lines
WITH failures AS (
    SELECT *, nullif(trim(message, E' \t\r\n'), '') AS by_note FROM week_of_lines WHERE status >= 500
), traces AS (
    SELECT service_name, trace, nullif(last(message ORDER BY ts, log_id), '') AS by_trace
    FROM week_of_lines WHERE line_type = 'app_error' AND trace != '' GROUP BY ALL
), during AS (
    SELECT f.log_id, l.message, row_number() OVER (PARTITION BY f.log_id ORDER BY l.ts, l.log_id) AS line_no
    FROM failures f JOIN week_of_lines l ON l.service_name = f.service_name AND l.ts BETWEEN f.ts AND f.ends_at
    WHERE l.http_request.status IS NULL
    QUALIFY line_no <= 30
), texts AS (
    SELECT log_id, string_agg(message, chr(10) ORDER BY line_no) AS text,
        '(?i)can''t|cannot|unable|refused|denied|timed out|failed' AS words
    FROM during GROUP BY log_id
), windows AS (
    SELECT log_id, words || '|timeout|exception|error|invalid' AS error_words,
        list_filter([trim(piece, E' \t\r\n') FOR piece IN string_split(text, chr(10))], lambda p: p != '') AS pieces,
        CASE WHEN regexp_matches(text, error_words) THEN coalesce(
            list_filter(pieces, lambda p: length(p) > 20 AND regexp_matches(p, words || '|unreachable'))[1],
            list_filter(pieces, lambda p: length(p) > 20 AND regexp_matches(p, error_words))[1],
            pieces[-1]) END AS by_window
    FROM texts
)
SELECT log_id,
    CASE WHEN by_note IS NOT NULL THEN 'note' WHEN by_trace IS NOT NULL THEN 'trace'
         WHEN by_window IS NOT NULL THEN 'window' ELSE 'none' END AS reason_source,
    coalesce(by_note, by_trace, by_window) AS reason
FROM failures LEFT JOIN traces USING (service_name, trace) LEFT JOIN windows USING (log_id)
