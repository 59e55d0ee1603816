-- Outstanding bill balances per branch and local month of order creation.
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
), bal AS (
  SELECT b.order_id,
         b.total_amount - coalesce(al.allowance, 0) - r.ret - f.received + f.refunded AS outstanding
  FROM bills b JOIN rets r ON r.id = b.id JOIN flows f ON f.bill_id = b.id
  LEFT JOIN allow al ON al.id = b.id
)
SELECT o.branch_id, CAST(date_trunc('month', CAST(o.created_at + INTERVAL 8 HOUR AS DATE)) AS DATE) AS month,
       count(*) AS bill_rows, count(*) FILTER (WHERE outstanding <> 0) AS open_rows,
       CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding
FROM bal JOIN clinic_orders o ON o.id = bal.order_id
GROUP BY 1, 2
