-- Each cohort member once, with the earliest cohort-brand dispensing (created_at, then id).
WITH c AS (
  SELECT o.client_id, d.outgoing_id, d.created_at, d.chinese_name,
         row_number() OVER (PARTITION BY o.client_id ORDER BY d.created_at, d.outgoing_id) AS rn
  FROM dispensings d JOIN clinic_orders o ON o.id = d.order_id
  WHERE regexp_matches(d.chinese_name, '週纖達|猛健樂') AND o.client_id IS NOT NULL
)
SELECT client_id, outgoing_id AS first_outgoing_id, created_at AS first_dispensed_at, chinese_name
FROM c WHERE rn = 1
