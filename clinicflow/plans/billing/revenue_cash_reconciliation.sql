WITH roots AS (
  SELECT id AS order_id, coalesce(parent_id, id) AS root FROM clinic_orders
), amounts AS (
  SELECT order_id, p.amount AS credited, 0 AS kept
  FROM (SELECT order_id, unnest(payments) AS p FROM order_lines WHERE parent_id IS NULL)
  UNION ALL
  SELECT b.order_id, 0, d.amount
  FROM (SELECT DISTINCT * FROM bill_transactions WHERE transaction_type IN (0, 1)) d JOIN bills b ON b.id = d.bill_id
), sums AS (
  SELECT coalesce(r.root, a.order_id) AS root_order_id, coalesce(sum(credited), 0) AS credited, coalesce(sum(kept), 0) AS kept
  FROM amounts a LEFT JOIN roots r USING (order_id) GROUP BY 1
)
SELECT root_order_id, (SELECT branch_id FROM clinic_orders WHERE id = root_order_id) AS branch_id,
       CAST(credited AS DECIMAL(18, 2)) AS credited, CAST(kept AS DECIMAL(18, 2)) AS kept,
       CAST(credited - kept AS DECIMAL(18, 2)) AS difference
FROM sums
