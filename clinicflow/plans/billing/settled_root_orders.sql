-- Root orders with a positive bill that is settled, with or without allowance.
WITH flows AS (
  SELECT bill_id, sum(greatest(amount, 0)) AS received, -sum(least(amount, 0)) AS refunded
  FROM (SELECT DISTINCT * FROM bill_transactions) WHERE transaction_type IN (0, 1)
  GROUP BY bill_id
), allow AS (
  SELECT id, sum(a.amount) AS allowance
  FROM (SELECT id, unnest(allowances) AS a FROM bills) GROUP BY id
), rets AS (
  SELECT id, coalesce(r, 0) AS ret
  FROM (SELECT id, unnest(CASE WHEN len(returns) = 0 THEN [NULL::DECIMAL(18,2)] ELSE returns END) AS r FROM bills)
), s AS (
  SELECT b.order_id, b.total_amount, coalesce(al.allowance, 0) AS allowance, r.ret,
         coalesce(f.received, 0) - coalesce(f.refunded, 0) AS net
  FROM bills b JOIN rets r ON r.id = b.id
  LEFT JOIN allow al ON al.id = b.id LEFT JOIN flows f ON f.bill_id = b.id
)
SELECT DISTINCT order_id FROM s
WHERE total_amount > 0 AND ret <> total_amount
  AND ((allowance > 0 AND net = total_amount - allowance) OR (allowance <= 0 AND net = total_amount))
