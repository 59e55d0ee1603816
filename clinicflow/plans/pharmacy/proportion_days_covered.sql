-- Adherence per member and drug, counted day by day: every covered local day is listed and
-- the distinct days up to the period end are counted.
WITH f AS (
  SELECT o.client_id, lower(split_part(d.english_name, ' ', 1)) AS drug,
         CAST(d.created_at + INTERVAL 8 HOUR AS DATE) AS d,
         CAST(floor(d.days) AS BIGINT) AS n
  FROM dispensings d
  JOIN clinic_orders o ON o.id = d.order_id
  WHERE regexp_matches(d.english_name, 'Saxenda|Rybelsus|Ozempic|Wegovy|Mounjaro', 'i')
    AND o.client_id IS NOT NULL AND d.days IS NOT NULL AND d.days > 0
    AND NOT coalesce(d.returned, false)
), g AS (
  SELECT client_id, drug, min(d) AS first_fill, count(*) AS fills
  FROM f GROUP BY client_id, drug
), days AS (
  SELECT client_id, drug, d + CAST(unnest(range(n)) AS INTEGER) AS day FROM f
), cov AS (
  SELECT client_id, drug, count(DISTINCT day) AS covered_days
  FROM days WHERE day <= DATE '2025-12-31'
  GROUP BY client_id, drug
)
SELECT g.client_id, g.drug, g.first_fill, g.fills,
       CAST(coalesce(cov.covered_days, 0) AS INTEGER) AS covered_days,
       CAST(DATE '2025-12-31' - g.first_fill + 1 AS INTEGER) AS period_days,
       CAST(coalesce(cov.covered_days, 0) AS DOUBLE) / (DATE '2025-12-31' - g.first_fill + 1) AS pdc
FROM g
LEFT JOIN cov ON cov.client_id = g.client_id AND cov.drug = g.drug
WHERE g.first_fill <= DATE '2025-12-31'
