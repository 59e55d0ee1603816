-- Monthly weight summary per member from valid InBody weights.
WITH w AS (
  SELECT id, member_id, date, weight FROM (
    SELECT DISTINCT id, member_id, date,
      CASE WHEN json_type(jd, '$.weight') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
            AND regexp_full_match(json_extract_string(jd, '$.weight'), '[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(json_extract_string(jd, '$.weight') AS DECIMAL(18,6)) END AS weight
    FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS jd FROM measurements WHERE provider = 'InBody'))
  WHERE member_id IS NOT NULL AND date IS NOT NULL AND weight IS NOT NULL
)
SELECT member_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS readings,
       min(weight) AS min_weight, max(weight) AS max_weight,
       arg_max(weight, (date, id)) AS last_weight
FROM w GROUP BY 1, 2
