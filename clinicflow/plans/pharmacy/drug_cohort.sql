-- Clients ever dispensed a cohort brand (matched in the Chinese name).
SELECT DISTINCT o.client_id
FROM dispensings d
JOIN clinic_orders o ON o.id = d.order_id
WHERE regexp_matches(d.chinese_name, '週纖達|猛健樂') AND o.client_id IS NOT NULL
