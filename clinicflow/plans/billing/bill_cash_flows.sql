-- Received and refunded per existing bill from distinct receipt and refund details.
SELECT d.bill_id,
       CAST(sum(greatest(d.amount, 0)) AS DECIMAL(18,2)) AS received,
       CAST(-sum(least(d.amount, 0)) AS DECIMAL(18,2)) AS refunded
FROM (SELECT DISTINCT * FROM bill_transactions) d
WHERE d.transaction_type IN (0, 1) AND d.bill_id IN (SELECT id FROM bills)
GROUP BY d.bill_id
