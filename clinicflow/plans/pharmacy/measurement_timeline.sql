-- Wegovy dispensings plus one follow-up row per client, each with the nearest InBody and
-- HbA1c readings (distance in days, then earlier date, then lower id; undated last).
WITH ib_raw AS (
  SELECT DISTINCT id, member_id, date, CASE WHEN json_valid(data) THEN data END AS jd FROM measurements WHERE provider = 'InBody'
), ib_kv AS (
  SELECT id, member_id, date, k.key AS metric,
         CASE json_type(jd, '$.' || k.key)
           WHEN 'VARCHAR' THEN json_extract_string(jd, '$.' || k.key)
           WHEN 'DOUBLE' THEN regexp_extract(jd, '"' || k.key || '"\s*:\s*([-+0-9.eE]+)', 1)
           WHEN 'UBIGINT' THEN json_extract_string(jd, '$.' || k.key)
           WHEN 'BIGINT' THEN json_extract_string(jd, '$.' || k.key)
         END AS raw
  FROM ib_raw, (VALUES ('weight'), ('body_fat_mass'), ('body_fat_mass_percentage'),
                       ('waist_circumference'), ('bmi'), ('muscle_mass')) k(key)
), ib AS (
  SELECT id, member_id, date,
         max(v) FILTER (WHERE metric = 'weight') AS weight,
         max(v) FILTER (WHERE metric = 'body_fat_mass') AS body_fat_mass,
         max(v) FILTER (WHERE metric = 'body_fat_mass_percentage') AS body_fat_mass_percentage,
         max(v) FILTER (WHERE metric = 'waist_circumference') AS waist_circumference,
         max(v) FILTER (WHERE metric = 'bmi') AS bmi,
         max(v) FILTER (WHERE metric = 'muscle_mass') AS muscle_mass
  FROM (SELECT *, CASE WHEN regexp_full_match(raw, '[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(raw AS DECIMAL(18,6)) END AS v FROM ib_kv)
  GROUP BY id, member_id, date
), sb AS (
  SELECT id, member_id, date,
         CASE WHEN raw IS NULL OR raw = '' THEN '（待釐清）'
              WHEN regexp_full_match(raw, '[0-9]+(\.[0-9]+)?') THEN raw
              ELSE raw || '（待釐清）' END AS hba1c
  FROM (SELECT DISTINCT id, member_id, date,
               json_extract_string(CASE WHEN json_valid(data) THEN data END, '$.hba1c') AS raw
        FROM measurements WHERE provider = 'soft_bio')
), disp AS (
  SELECT 'd' || CAST(d.outgoing_id AS VARCHAR) AS aid, d.outgoing_id,
         d.created_at AS dispensed_at, d.returned, d.english_name, d.chinese_name,
         d.minimum_unit, d.package_amount, d.single_amount, d.frequency, d.days,
         d.medicine_amount, o.client_id, o.user_id, CAST(o.order_date AS TIMESTAMP) AS order_date,
         o.total, CAST(NULL AS VARCHAR) AS row_type
  FROM dispensings d LEFT JOIN clinic_orders o ON o.id = d.order_id
  WHERE regexp_matches(d.english_name, 'Wegovy', 'i')
), fu AS (
  SELECT 'f' || coalesce(CAST(client_id AS VARCHAR), '') AS aid, CAST(NULL AS BIGINT) AS outgoing_id,
         CAST(NULL AS TIMESTAMP) AS dispensed_at, CAST(NULL AS BOOLEAN) AS returned,
         CAST(NULL AS VARCHAR) AS english_name, CAST(NULL AS VARCHAR) AS chinese_name,
         CAST(NULL AS VARCHAR) AS minimum_unit, CAST(NULL AS DECIMAL(18,6)) AS package_amount,
         CAST(NULL AS DECIMAL(18,6)) AS single_amount, CAST(NULL AS VARCHAR) AS frequency,
         CAST(NULL AS DECIMAL(18,6)) AS days, CAST(NULL AS DECIMAL(18,6)) AS medicine_amount,
         client_id, CAST(NULL AS BIGINT) AS user_id,
         CAST(max(order_date) + INTERVAL 28 DAY AS TIMESTAMP) AS order_date,
         CAST(NULL AS DECIMAL(18,2)) AS total, 'last_order_plus_28d' AS row_type
  FROM disp GROUP BY client_id
), r AS (
  SELECT * FROM disp UNION ALL SELECT * FROM fu
), bp AS (
  SELECT r.aid, b.*, row_number() OVER (
           PARTITION BY r.aid
           ORDER BY abs(date_diff('day', CAST(r.order_date AS DATE), b.date)) NULLS LAST,
                    b.date NULLS LAST, b.id) AS rn
  FROM r JOIN ib b ON b.member_id = r.client_id
), lp AS (
  SELECT r.aid, s.*, row_number() OVER (
           PARTITION BY r.aid
           ORDER BY abs(date_diff('day', CAST(r.order_date AS DATE), s.date)) NULLS LAST,
                    s.date NULLS LAST, s.id) AS rn
  FROM r JOIN sb s ON s.member_id = r.client_id
)
SELECT r.outgoing_id, r.dispensed_at, r.returned, r.english_name, r.chinese_name,
       r.minimum_unit, r.package_amount, r.single_amount, r.frequency, r.days,
       r.medicine_amount, r.client_id, r.user_id, r.order_date, r.total,
       bp.date AS body_date, bp.weight, bp.body_fat_mass, bp.body_fat_mass_percentage,
       bp.waist_circumference, bp.bmi, bp.muscle_mass,
       lp.date AS lab_date, lp.hba1c, r.row_type
FROM r
LEFT JOIN bp ON bp.aid = r.aid AND bp.rn = 1
LEFT JOIN lp ON lp.aid = r.aid AND lp.rn = 1
ORDER BY r.order_date
