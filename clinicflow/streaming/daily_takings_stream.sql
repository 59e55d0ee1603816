-- Net on-time receipts per branch and local day; details recorded over 48 hours after payment
-- are counted as dropped instead.
WITH d AS (
  SELECT t.amount, o.branch_id, CAST(t.paid_at + INTERVAL 8 HOUR AS DATE) AS local_date,
         t.created_at <= t.paid_at + INTERVAL 48 HOUR AS on_time
  FROM (SELECT DISTINCT * FROM bill_transactions) t
  JOIN bills b ON b.id = t.bill_id LEFT JOIN clinic_orders o ON o.id = b.order_id
  WHERE t.transaction_type IN (0, 1)
)
SELECT branch_id, local_date,
       CAST(coalesce(sum(amount) FILTER (WHERE on_time), 0) AS DECIMAL(18,2)) AS net_amount,
       count(*) FILTER (WHERE on_time) AS on_time,
       count(*) FILTER (WHERE NOT on_time) AS late_dropped
FROM d GROUP BY branch_id, local_date
