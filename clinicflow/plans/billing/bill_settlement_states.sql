-- Settlement state per bill and full return; missing amounts count as 0.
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
), base AS (
  SELECT b.id AS bill_id, b.order_id, b.total_amount,
         CAST(coalesce(al.allowance, 0) AS DECIMAL(18,2)) AS allowance,
         CAST(r.return_amount AS DECIMAL(18,2)) AS return_amount,
         CAST(coalesce(f.received, 0) AS DECIMAL(18,2)) AS received,
         CAST(coalesce(f.refunded, 0) AS DECIMAL(18,2)) AS refunded
  FROM bills b JOIN rets r ON r.id = b.id
  LEFT JOIN allow al ON al.id = b.id LEFT JOIN flows f ON f.bill_id = b.id
)
SELECT *,
  CASE WHEN return_amount = total_amount THEN
         CASE WHEN received - refunded = 0 THEN '已結清(全退)'
              WHEN received - refunded > 0 THEN '未結清(全退)' ELSE '異常(全退)' END
       WHEN allowance > 0 THEN
         CASE WHEN received - refunded = total_amount - allowance THEN '已結清(有折讓)'
              ELSE '未結清(有折讓)' END
       WHEN received - refunded = total_amount THEN '已結清'
       ELSE '未結清' END AS state
FROM base
