SELECT count(*) AS total_orders FROM silver_orders
