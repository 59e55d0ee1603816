-- HbA1c text with the review marker on empty and non-numeric values.
WITH m AS (
  SELECT DISTINCT id, member_id, date,
         json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.hba1c') AS raw
  FROM measurements WHERE provider = 'soft_bio'
)
SELECT id, member_id, date,
       CASE WHEN raw IS NULL OR raw = '' THEN '（待釐清）'
            WHEN regexp_full_match(raw, '[0-9]+(\.[0-9]+)?') THEN raw
            ELSE raw || '（待釐清）' END AS hba1c
FROM m
