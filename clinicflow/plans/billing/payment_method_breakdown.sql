-- Receipt and refund details spread over seven payment-method columns.
SELECT detail_id, bill_id, CAST(paid_at + INTERVAL 8 HOUR AS DATE) AS local_date,
       paid_at + INTERVAL 8 HOUR AS local_time, amount,
       CASE WHEN method = '現金' THEN amount ELSE 0 END::DECIMAL(18,2) AS cash,
       CASE WHEN method = '實體刷卡' THEN amount ELSE 0 END::DECIMAL(18,2) AS card_in_person,
       CASE WHEN method = '綠界刷卡機' THEN amount ELSE 0 END::DECIMAL(18,2) AS card_terminal_1,
       CASE WHEN method = '聯合刷卡機' THEN amount ELSE 0 END::DECIMAL(18,2) AS card_terminal_2,
       CASE WHEN method = '線上刷卡' THEN amount ELSE 0 END::DECIMAL(18,2) AS online_card,
       CASE WHEN method = '匯款' THEN amount ELSE 0 END::DECIMAL(18,2) AS transfer,
       CASE WHEN method = '公關費' THEN amount ELSE 0 END::DECIMAL(18,2) AS pr_expense
FROM (SELECT DISTINCT * FROM bill_transactions)
WHERE transaction_type IN (0, 1)
