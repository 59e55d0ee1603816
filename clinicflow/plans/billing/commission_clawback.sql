WITH roots AS (
  SELECT id AS order_id, coalesce(parent_id, id) AS root FROM clinic_orders
), sellers AS (
  SELECT coalesce(r.root, l.order_id) AS root, user_id AS seller_id, sum(p.amount) AS credited
  FROM (SELECT order_id, user_id, unnest(payments) AS p FROM order_lines WHERE parent_id IS NULL) l
  LEFT JOIN roots r USING (order_id) GROUP BY ALL HAVING sum(p.amount) > 0
), refunds AS (
  SELECT coalesce(r.root, b.order_id) AS root,
         CAST(date_trunc('month', d.paid_at + INTERVAL 8 HOUR) AS DATE) AS month,
         CAST(-sum(d.amount) * 100 AS HUGEINT) AS cents
  FROM (SELECT DISTINCT * FROM bill_transactions WHERE transaction_type IN (0, 1) AND amount < 0) d
  JOIN bills b ON b.id = d.bill_id LEFT JOIN roots r ON r.order_id = b.order_id GROUP BY ALL
), parts AS (
  SELECT f.*, s.seller_id, s.credited, CAST(s.credited * 100 AS HUGEINT) AS weight,
         CAST(sum(s.credited) OVER (PARTITION BY f.root, f.month) * 100 AS HUGEINT) AS total
  FROM refunds f LEFT JOIN sellers s USING (root)
), placed AS (
  SELECT *, cents * weight // total AS whole,
         row_number() OVER (PARTITION BY root, month ORDER BY cents * weight % total DESC, seller_id NULLS LAST) AS place
  FROM parts
)
SELECT root AS root_order_id, month, seller_id, CAST(coalesce(credited, 0) AS DECIMAL(18, 2)) AS credited,
       CAST(CAST(CASE WHEN total IS NULL THEN cents
                      WHEN place <= cents - sum(whole) OVER (PARTITION BY root, month) THEN whole + 1
                      ELSE whole END AS DECIMAL(20, 2)) * 0.01 AS DECIMAL(18, 2)) AS share
FROM placed
