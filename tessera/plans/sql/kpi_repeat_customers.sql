SELECT count(*) AS repeat_customers FROM (SELECT customer_id FROM silver_orders GROUP BY customer_id HAVING count(*) >= 2)
