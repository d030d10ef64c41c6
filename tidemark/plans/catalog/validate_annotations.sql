-- uses: judged_annotations
SELECT response_id, subject, reason, CASE WHEN reason IS NULL THEN method END AS dedup_method FROM judged_annotations
