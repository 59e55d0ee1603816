-- Expected and outstanding per bill (and full return) with receipt or refund details.
WITH flows AS (
  SELECT bill_id, sum(greatest(amount, 0)) AS received, -sum(least(amount, 0)) AS refunded
  FROM (SELECT DISTINCT * FROM bill_transactions) WHERE transaction_type IN (0, 1)
  GROUP BY bill_id
), allow AS (
  SELECT id, sum(a.amount) AS allowance
  FROM (SELECT id, unnest(allowances) AS a FROM bills) GROUP BY id
), rets AS (
  SELECT id, coalesce(r, 0) AS return_amount
  FROM (SELECT id, unnest(CASE WHEN len(returns) = 0 THEN [NULL::DECIMAL(18,2)] ELSE returns END) AS r FROM bills)
)
SELECT b.id AS bill_id, b.order_id,
       CAST(b.total_amount - coalesce(al.allowance, 0) - r.return_amount AS DECIMAL(18,2)) AS expected,
       CAST(f.received AS DECIMAL(18,2)) AS received, CAST(f.refunded AS DECIMAL(18,2)) AS refunded,
       CAST(b.total_amount - coalesce(al.allowance, 0) - r.return_amount - f.received + f.refunded
            AS DECIMAL(18,2)) AS outstanding
FROM bills b JOIN rets r ON r.id = b.id JOIN flows f ON f.bill_id = b.id
LEFT JOIN allow al ON al.id = b.id
