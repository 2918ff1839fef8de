SELECT CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(*), 0) AS avg_order_amount FROM silver_orders
