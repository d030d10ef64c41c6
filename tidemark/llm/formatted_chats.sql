-- omits: formatted_chars, n_blocks, formatted, loss_spans
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), spelled AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS all_turns,
        coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS replies
    FROM turns
    GROUP BY conv_id
)
SELECT
    conv_id, n_turns, sha256(all_turns) AS turns_sha256, length(replies) AS loss_chars, sha256(replies) AS loss_sha256
FROM spelled
