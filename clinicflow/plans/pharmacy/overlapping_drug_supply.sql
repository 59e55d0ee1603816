-- One row per client, drug, doctor and supplied day; two drugs on one day are a shared day.
WITH supplied AS (
  SELECT DISTINCT o.client_id, lower(split_part(d.english_name, ' ', 1)) AS drug, o.user_id,
         CAST(d.created_at + INTERVAL 8 HOUR AS DATE) + CAST(unnest(range(CAST(floor(d.days) AS BIGINT))) AS INTEGER) AS day
  FROM dispensings d JOIN clinic_orders o ON o.id = d.order_id
  WHERE regexp_matches(d.english_name, 'Saxenda|Rybelsus|Ozempic|Wegovy|Mounjaro', 'i') AND d.returned IS NOT TRUE
    AND o.client_id IS NOT NULL AND d.days >= 1
), shared AS (
  SELECT a.client_id, a.drug AS drug_a, b.drug AS drug_b, a.day, unnest([a.user_id, b.user_id]) AS doctor
  FROM supplied a JOIN supplied b ON a.client_id = b.client_id AND a.day = b.day AND a.drug < b.drug
)
SELECT client_id, drug_a, drug_b, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS shared_days, count(DISTINCT doctor) AS doctors
FROM shared GROUP BY ALL
