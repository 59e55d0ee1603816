WITH fills AS (
  SELECT o.client_id, lower(split_part(d.english_name, ' ', 1)) AS drug, d.created_at, d.outgoing_id,
         d.medicine_branch_id, CAST(d.created_at + INTERVAL 8 HOUR AS DATE) AS day, CAST(trunc(d.days) AS INTEGER) AS days
  FROM dispensings d JOIN clinic_orders o ON o.id = d.order_id
  WHERE regexp_matches(d.english_name, 'saxenda|rybelsus|ozempic|wegovy|mounjaro', 'i')
    AND d.returned IS NOT TRUE AND d.days >= 1 AND o.client_id IS NOT NULL
    AND CAST(d.created_at + INTERVAL 8 HOUR AS DATE) <= DATE '2025-12-01'
), latest AS (
  SELECT * FROM fills QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC, outgoing_id DESC) = 1
), ends AS (
  SELECT client_id, drug, max(day + days - 1) AS supply_end FROM fills GROUP BY client_id, drug
), names AS (
  SELECT id AS client_id, name FROM members QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT l.client_id, n.name AS client_name,
       l.medicine_branch_id AS branch_id, l.drug, l.day AS last_fill, e.supply_end,
       (SELECT min(v.date) FROM visits v WHERE v.client_id = l.client_id AND v.date >= DATE '2025-12-01'
          AND v.created_at < TIMESTAMP '2025-12-01' AND v.state <> 4) AS next_booking
FROM latest l JOIN ends e USING (client_id, drug) LEFT JOIN names n USING (client_id)
WHERE e.supply_end BETWEEN DATE '2025-12-01' - 28 AND DATE '2025-12-01' + 28
