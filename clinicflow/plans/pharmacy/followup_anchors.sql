-- Last Wegovy order date per client plus 28 days.
SELECT o.client_id, max(o.order_date) AS last_order_date,
       CAST(max(o.order_date) + 28 AS TIMESTAMP) AS target_date,
       'last_order_plus_28d' AS row_type
FROM dispensings d
LEFT JOIN clinic_orders o ON o.id = d.order_id
WHERE regexp_matches(d.english_name, 'Wegovy', 'i')
GROUP BY o.client_id
