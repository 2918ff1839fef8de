SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM st_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
