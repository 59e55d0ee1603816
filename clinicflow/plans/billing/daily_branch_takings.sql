-- Daily net takings per branch and payment method.
WITH d AS (
  SELECT t.*, o.branch_id, CAST(t.paid_at + INTERVAL 8 HOUR AS DATE) AS local_date
  FROM (SELECT DISTINCT * FROM bill_transactions) t
  JOIN bills b ON b.id = t.bill_id LEFT JOIN clinic_orders o ON o.id = b.order_id
  WHERE t.transaction_type IN (0, 1)
)
SELECT branch_id, local_date, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(18,2)) AS net_amount,
       CAST(sum(CASE WHEN method = '現金' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS cash,
       CAST(sum(CASE WHEN method = '實體刷卡' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS card_in_person,
       CAST(sum(CASE WHEN method = '綠界刷卡機' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS card_terminal_1,
       CAST(sum(CASE WHEN method = '聯合刷卡機' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS card_terminal_2,
       CAST(sum(CASE WHEN method = '線上刷卡' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS online_card,
       CAST(sum(CASE WHEN method = '匯款' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS transfer,
       CAST(sum(CASE WHEN method = '公關費' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS pr_expense,
       CAST(sum(CASE WHEN method IN ('現金', '實體刷卡', '綠界刷卡機', '聯合刷卡機', '線上刷卡', '匯款', '公關費')
                     THEN 0 ELSE amount END) AS DECIMAL(18,2)) AS other_methods
FROM d GROUP BY branch_id, local_date
