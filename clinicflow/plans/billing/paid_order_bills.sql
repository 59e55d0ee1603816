-- Non-void orders since the cut-off with each paid bill and the local day of creation.
SELECT o.id AS order_id, b.id AS bill_id, o.client_id, o.user_id, o.branch_id, o.order_date,
       o.created_at, CAST(o.created_at + INTERVAL 8 HOUR AS DATE) AS local_day
FROM clinic_orders o JOIN bills b ON b.order_id = o.id
WHERE o.created_at >= TIMESTAMP '2024-08-31 00:00:00' AND b.paid_amount > 0 AND o.state <> 900
