-- For each attended visit, the client's dated InBody reading nearest in date.
WITH w AS (
  SELECT id, member_id, date,
    CASE WHEN json_type(jd, '$.weight') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
          AND regexp_full_match(json_extract_string(jd, '$.weight'), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(json_extract_string(jd, '$.weight') AS DECIMAL(18,6)) END AS weight,
    CASE WHEN json_type(jd, '$.bmi') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
          AND regexp_full_match(json_extract_string(jd, '$.bmi'), '[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(json_extract_string(jd, '$.bmi') AS DECIMAL(18,6)) END AS bmi
  FROM (SELECT DISTINCT id, member_id, date, CASE WHEN json_valid(data) THEN data END AS jd
        FROM measurements WHERE provider = 'InBody')
  WHERE member_id IS NOT NULL AND date IS NOT NULL
), v AS (
  SELECT DISTINCT id, client_id, date FROM visits WHERE state = 2 AND client_id IS NOT NULL
), pick AS (
  SELECT v.id AS visit_id, w.id, w.date, w.weight, w.bmi,
         row_number() OVER (PARTITION BY v.id ORDER BY abs(date_diff('day', v.date, w.date)), w.date, w.id) AS rn
  FROM v JOIN w ON w.member_id = v.client_id
)
SELECT v.id AS visit_id, v.client_id, v.date AS visit_date, p.id AS reading_id, p.date AS reading_date,
       CAST(abs(date_diff('day', v.date, p.date)) AS INTEGER) AS days_apart, p.weight, p.bmi
FROM v LEFT JOIN pick p ON p.visit_id = v.id AND p.rn = 1
