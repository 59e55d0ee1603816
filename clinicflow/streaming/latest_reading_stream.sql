-- Latest valid InBody weight per member: latest date, then latest created_at, then highest id.
WITH m AS (
  SELECT DISTINCT id, member_id, date, created_at, CASE WHEN json_valid(data) THEN data END AS jd
  FROM measurements WHERE provider = 'InBody'
), raw AS (
  SELECT id, member_id, date, created_at,
         CASE json_type(jd, '$.weight')
           WHEN 'VARCHAR' THEN json_extract_string(jd, '$.weight')
           WHEN 'DOUBLE' THEN regexp_extract(jd, '"weight"\s*:\s*([-+0-9.eE]+)', 1)
           WHEN 'UBIGINT' THEN json_extract_string(jd, '$.weight')
           WHEN 'BIGINT' THEN json_extract_string(jd, '$.weight')
         END AS w
  FROM m
), valid AS (
  SELECT id, member_id, date, created_at, TRY_CAST(w AS DECIMAL(18,6)) AS weight
  FROM raw
  WHERE regexp_full_match(w, '[0-9]+(\.[0-9]+)?') AND member_id IS NOT NULL AND date IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY date DESC, created_at DESC, id DESC) AS rn
  FROM valid WHERE weight IS NOT NULL
)
SELECT member_id, id AS reading_id, date, weight, created_at FROM ranked WHERE rn = 1
