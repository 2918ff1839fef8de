SELECT count(DISTINCT customer_id) AS active_customers FROM silver_orders
