-- Rows whose id reference points to nothing, per foreign-key link.
SELECT 'visits.client_id' AS link, 'members' AS target, count(*) AS checked,
       count(*) FILTER (WHERE client_id NOT IN (SELECT id FROM members)) AS orphans
FROM (SELECT DISTINCT * FROM visits) WHERE client_id IS NOT NULL
UNION ALL
SELECT 'clinic_orders.client_id' AS link, 'members' AS target, count(*) AS checked,
       count(*) FILTER (WHERE client_id NOT IN (SELECT id FROM members)) AS orphans
FROM (SELECT DISTINCT * FROM clinic_orders) WHERE client_id IS NOT NULL
UNION ALL
SELECT 'measurements.member_id' AS link, 'members' AS target, count(*) AS checked,
       count(*) FILTER (WHERE member_id NOT IN (SELECT id FROM members)) AS orphans
FROM (SELECT DISTINCT * FROM measurements) WHERE member_id IS NOT NULL
UNION ALL
SELECT 'class_enrolments.client_id' AS link, 'members' AS target, count(*) AS checked,
       count(*) FILTER (WHERE client_id NOT IN (SELECT id FROM members)) AS orphans
FROM (SELECT DISTINCT * FROM class_enrolments) WHERE client_id IS NOT NULL
UNION ALL
SELECT 'clinic_orders.parent_id' AS link, 'clinic_orders' AS target, count(*) AS checked,
       count(*) FILTER (WHERE parent_id NOT IN (SELECT id FROM clinic_orders)) AS orphans
FROM (SELECT DISTINCT * FROM clinic_orders) WHERE parent_id IS NOT NULL
UNION ALL
SELECT 'order_lines.order_id' AS link, 'clinic_orders' AS target, count(*) AS checked,
       count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM clinic_orders)) AS orphans
FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NOT NULL
UNION ALL
SELECT 'bills.order_id' AS link, 'clinic_orders' AS target, count(*) AS checked,
       count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM clinic_orders)) AS orphans
FROM (SELECT DISTINCT * FROM bills) WHERE order_id IS NOT NULL
UNION ALL
SELECT 'dispensings.order_id' AS link, 'clinic_orders' AS target, count(*) AS checked,
       count(*) FILTER (WHERE order_id NOT IN (SELECT id FROM clinic_orders)) AS orphans
FROM (SELECT DISTINCT * FROM dispensings) WHERE order_id IS NOT NULL
UNION ALL
SELECT 'order_lines.product_id' AS link, 'products' AS target, count(*) AS checked,
       count(*) FILTER (WHERE product_id NOT IN (SELECT id FROM products)) AS orphans
FROM (SELECT DISTINCT * FROM order_lines) WHERE product_id IS NOT NULL
UNION ALL
SELECT 'order_lines.parent_id' AS link, 'order_lines' AS target, count(*) AS checked,
       count(*) FILTER (WHERE parent_id NOT IN (SELECT id FROM order_lines)) AS orphans
FROM (SELECT DISTINCT * FROM order_lines) WHERE parent_id IS NOT NULL
UNION ALL
SELECT 'bill_transactions.bill_id' AS link, 'bills' AS target, count(*) AS checked,
       count(*) FILTER (WHERE bill_id NOT IN (SELECT id FROM bills)) AS orphans
FROM (SELECT DISTINCT * FROM bill_transactions) WHERE bill_id IS NOT NULL
UNION ALL
SELECT 'clinic_orders.user_id' AS link, 'staff' AS target, count(*) AS checked,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM staff)) AS orphans
FROM (SELECT DISTINCT * FROM clinic_orders) WHERE user_id IS NOT NULL
UNION ALL
SELECT 'order_lines.user_id' AS link, 'staff' AS target, count(*) AS checked,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM staff)) AS orphans
FROM (SELECT DISTINCT * FROM order_lines) WHERE user_id IS NOT NULL
UNION ALL
SELECT 'visits.branch_id' AS link, 'branches' AS target, count(*) AS checked,
       count(*) FILTER (WHERE branch_id NOT IN (SELECT id FROM branches)) AS orphans
FROM (SELECT DISTINCT * FROM visits) WHERE branch_id IS NOT NULL
UNION ALL
SELECT 'clinic_orders.branch_id' AS link, 'branches' AS target, count(*) AS checked,
       count(*) FILTER (WHERE branch_id NOT IN (SELECT id FROM branches)) AS orphans
FROM (SELECT DISTINCT * FROM clinic_orders) WHERE branch_id IS NOT NULL
