-- Top five products by discounted revenue per branch and local month.
WITH g AS (
  SELECT o.branch_id, CAST(date_trunc('month', CAST(o.created_at + INTERVAL 8 HOUR AS DATE)) AS DATE) AS month,
         l.product_id, CAST(sum(l.discounted_amount) AS DECIMAL(18,2)) AS revenue, count(*) AS lines
  FROM order_lines l JOIN clinic_orders o ON o.id = l.order_id
  WHERE o.state <> 900 GROUP BY 1, 2, 3
)
SELECT branch_id, month, CAST(rk AS INTEGER) AS rank, product_id, revenue, lines
FROM (SELECT *, row_number() OVER (PARTITION BY branch_id, month ORDER BY revenue DESC, product_id) AS rk FROM g)
WHERE rk <= 5
