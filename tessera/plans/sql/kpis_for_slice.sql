, sel AS (SELECT * FROM silver_customers WHERE (CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN 'under 18' WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' ELSE '56+' END) = '26-35' AND city = 'Harlow Bay'),
so AS (SELECT * FROM silver_orders WHERE customer_id IN (SELECT customer_id FROM sel) AND year(order_date) = 2024),
sc AS (SELECT * FROM sel WHERE year(signup_date) = 2024),
pr AS (SELECT product_id, avg(CAST(rating AS DOUBLE)) AS rating FROM silver_products WHERE rating IS NOT NULL GROUP BY product_id)
SELECT (SELECT count(DISTINCT customer_id) FROM sc) AS total_customers,
  (SELECT count(*) FROM so) AS total_orders,
  (SELECT count(DISTINCT customer_id) FROM so) AS active_customers,
  (SELECT count(*) FROM (SELECT customer_id FROM so GROUP BY 1 HAVING count(*) >= 2)) AS repeat_customers,
  (SELECT CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(*), 0) FROM so) AS avg_order_amount,
  (SELECT avg(customer_satisfaction_score) FROM sc) AS avg_customer_score,
  (SELECT avg(pr.rating) FROM so JOIN pr ON so.product_id = pr.product_id) AS avg_order_rating
