, pr AS (SELECT product_id, avg(CAST(rating AS DOUBLE)) AS rating FROM silver_products WHERE rating IS NOT NULL GROUP BY product_id)
SELECT (SELECT avg(customer_satisfaction_score) FROM silver_customers) AS avg_customer_score,
  (SELECT avg(pr.rating) FROM silver_orders o JOIN pr ON o.product_id = pr.product_id) AS avg_order_rating
