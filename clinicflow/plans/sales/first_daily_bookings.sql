-- Earliest-created booking per branch, client and day since the cut-off, ties kept.
WITH v AS (SELECT DISTINCT * FROM visits WHERE date >= DATE '2024-08-31')
SELECT id AS visit_id, branch_id, client_id, date, time, created_at,
       json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.therapy_stage') AS therapy_stage,
       json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.visit_purpose') AS visit_purpose
FROM (SELECT *, rank() OVER (PARTITION BY branch_id, client_id, date ORDER BY created_at) AS rk FROM v)
WHERE rk = 1
