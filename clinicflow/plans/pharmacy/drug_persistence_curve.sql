WITH fill AS (
  SELECT DISTINCT o.client_id, lower(split_part(d.english_name, ' ', 1)) AS drug,
         CAST(d.created_at + INTERVAL 8 HOUR AS DATE) AS d, CAST(floor(d.days) AS INTEGER) AS n
  FROM dispensings d JOIN clinic_orders o ON o.id = d.order_id
  WHERE regexp_matches(d.english_name, 'Saxenda|Rybelsus|Ozempic|Wegovy|Mounjaro', 'i')
    AND NOT coalesce(d.returned, false) AND d.days >= 1 AND o.client_id IS NOT NULL
), covered AS (
  SELECT DISTINCT client_id, drug, CAST(unnest(generate_series(d, d + (n - 1), INTERVAL 1 DAY)) AS DATE) AS day
  FROM fill WHERE d <= DATE '2026-01-01'
), gap AS (
  SELECT *, coalesce(lead(day) OVER (PARTITION BY client_id, drug ORDER BY day), DATE '2026-01-02') - day - 1 AS uncovered
  FROM covered WHERE day <= DATE '2026-01-01'
), therapy AS (
  SELECT client_id, drug, coalesce(min(day) FILTER (uncovered > 28), max(day)) - min(day) + 1 AS length,
         bool_or(uncovered > 28) AS stopped
  FROM gap GROUP BY client_id, drug
), stop AS (
  SELECT drug, length, count(*) AS stopped FROM therapy WHERE stopped GROUP BY drug, length
), risk AS (
  SELECT s.drug, s.length, count(*) AS at_risk, any_value(s.stopped) AS stopped
  FROM stop s JOIN therapy t ON t.drug = s.drug AND t.length >= s.length GROUP BY s.drug, s.length
)
SELECT drug, CAST(length AS INTEGER) AS length, at_risk, stopped,
       product(1 - stopped / at_risk) OVER (PARTITION BY drug ORDER BY length) AS persistence
FROM risk
