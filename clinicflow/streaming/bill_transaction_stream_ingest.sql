-- Every distinct payment detail once, with its local (UTC+8) payment day.
SELECT DISTINCT detail_id, payment_id, bill_id, transaction_type, paid_at, method_id, method,
       amount, created_at, CAST(paid_at + INTERVAL 8 HOUR AS DATE) AS local_paid_date
FROM bill_transactions
