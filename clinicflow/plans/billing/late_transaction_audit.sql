-- Payment details that arrived more than 48 hours after payment.
SELECT DISTINCT detail_id, bill_id, paid_at, created_at,
       CAST(floor(epoch(created_at - paid_at) / 3600) AS BIGINT) AS lag_hours
FROM bill_transactions
WHERE created_at > paid_at + INTERVAL 48 HOUR
