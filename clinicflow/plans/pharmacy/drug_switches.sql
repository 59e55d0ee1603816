-- Switches between GLP-1 drugs from one kept dispensing to the next, per member.
WITH f AS (
  SELECT o.client_id, lower(split_part(d.english_name, ' ', 1)) AS drug,
         d.created_at AS dispensed_at, d.outgoing_id
  FROM dispensings d
  JOIN clinic_orders o ON o.id = d.order_id
  WHERE regexp_matches(d.english_name, 'Saxenda|Rybelsus|Ozempic|Wegovy|Mounjaro', 'i')
    AND o.client_id IS NOT NULL AND NOT coalesce(d.returned, false)
), s AS (
  SELECT client_id, drug,
         lag(drug) OVER (PARTITION BY client_id ORDER BY dispensed_at, outgoing_id) AS from_drug
  FROM f
)
SELECT from_drug, drug AS to_drug, count(*) AS switches, count(DISTINCT client_id) AS members
FROM s
WHERE from_drug IS NOT NULL AND from_drug <> drug
GROUP BY from_drug, drug
