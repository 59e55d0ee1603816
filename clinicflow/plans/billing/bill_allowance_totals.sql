-- Allowance total per bill with at least one allowance element.
SELECT b.id AS bill_id, b.order_id,
       (SELECT CAST(sum(a.amount) AS DECIMAL(18,2)) FROM (SELECT unnest(b.allowances) AS a)) AS allowance
FROM bills b
WHERE len(b.allowances) > 0
