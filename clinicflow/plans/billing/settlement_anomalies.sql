-- Bills needing review, one row per bill and reason.
WITH flows AS (
  SELECT bill_id, sum(greatest(amount, 0)) AS received, -sum(least(amount, 0)) AS refunded
  FROM (SELECT DISTINCT * FROM bill_transactions) WHERE transaction_type IN (0, 1)
  GROUP BY bill_id
), rets AS (
  SELECT id, coalesce(r, 0) AS ret
  FROM (SELECT id, unnest(CASE WHEN len(returns) = 0 THEN [NULL::DECIMAL(18,2)] ELSE returns END) AS r FROM bills)
)
SELECT DISTINCT b.id AS bill_id, b.order_id, 'abnormal_full_return' AS reason
FROM bills b JOIN rets r ON r.id = b.id LEFT JOIN flows f ON f.bill_id = b.id
WHERE r.ret = b.total_amount AND coalesce(f.received, 0) - coalesce(f.refunded, 0) < 0
UNION ALL
SELECT b.id, b.order_id, 'refund_exceeds_receipts'
FROM bills b JOIN flows f ON f.bill_id = b.id WHERE f.refunded > f.received
UNION ALL
SELECT b.id, b.order_id, 'paid_amount_mismatch'
FROM bills b LEFT JOIN flows f ON f.bill_id = b.id
WHERE b.paid_amount <> coalesce(f.received, 0) - coalesce(f.refunded, 0)
