-- Each view's newest statement without comments and the content of literals, and the tables that it reads.
WITH newest AS (
    FROM view_definitions WHERE regexp_matches(create_query, '\S')
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY defined_at DESC, definition_id DESC) = 1
), bare AS (
    SELECT database_name, table_name,
        regexp_replace(create_query, '(?s)(`[^`]*`)|''[^'']*''|--[^\n]*|/\*.*?\*/', ' \1 ', 'g') AS spaced,
        regexp_replace(spaced, '\s*\.\s*', '.', 'g') AS code,
        regexp_extract_all(code, '(?i)\b(?:from|join)\s+((?:`[^`]*`|[\pL\pN_.])+)', 1) AS named,
        regexp_extract_all(replace(code, '`', ''), '(?i)([\pL\pN_]+)\s+as\s*\(', 1) AS defined
    FROM newest
)
SELECT database_name, table_name, database_name || '.' || table_name AS view_name, code,
    list_distinct([
        IF(contains(name, '.'), '', database_name || '.') || replace(name, '`', '')
        FOR name IN named IF NOT list_contains(defined, replace(name, '`', ''))
    ]) AS sources
FROM bare
