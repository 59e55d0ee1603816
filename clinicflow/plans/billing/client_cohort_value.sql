WITH paid AS (
  SELECT o.client_id, date_trunc('month', d.paid_at + INTERVAL 8 HOUR)::DATE AS month, d.amount
  FROM (SELECT DISTINCT * FROM bill_transactions WHERE transaction_type IN (0, 1)) d
  JOIN bills b ON b.id = d.bill_id JOIN clinic_orders o ON o.id = b.order_id
), firsts AS (
  SELECT client_id, min(month) AS cohort FROM paid WHERE amount > 0 AND client_id IS NOT NULL GROUP BY client_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_clients FROM firsts GROUP BY cohort
), cells AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_number,
         count(DISTINCT client_id) FILTER (amount > 0) AS paying_clients, coalesce(sum(amount), 0) AS net
  FROM paid JOIN firsts USING (client_id) WHERE month >= cohort GROUP BY ALL
)
SELECT cohort, c.month_number, s.cohort_clients, c.paying_clients, CAST(c.net AS DECIMAL(18, 2)) AS net_amount,
       CAST((SELECT sum(e.net) FROM cells e WHERE e.cohort = c.cohort AND e.month_number <= c.month_number)
            AS DECIMAL(18, 2)) AS value_to_date
FROM cells c JOIN sizes s USING (cohort)
