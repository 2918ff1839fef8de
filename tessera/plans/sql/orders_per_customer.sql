SELECT customer_id, count(*) AS total_orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount,
  CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order_amount
FROM silver_orders GROUP BY customer_id
