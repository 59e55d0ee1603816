-- GLP-1 dispensings with the source order's client, doctor, date and total.
SELECT d.outgoing_id, d.created_at AS dispensed_at, d.returned, d.medicine_branch_id,
       d.english_name, d.chinese_name, d.minimum_unit, d.package_amount, d.single_amount,
       d.frequency, d.days, d.medicine_amount, d.order_id,
       o.client_id, o.user_id, o.order_date, o.total
FROM dispensings d
LEFT JOIN clinic_orders o ON o.id = d.order_id
WHERE regexp_matches(d.english_name, 'Saxenda|Rybelsus|Ozempic|Wegovy|Mounjaro', 'i')
