SELECT 'customer_agg' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS column_name, count(*) FILTER (WHERE customer_satisfaction_score IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS column_name, count(*) FILTER (WHERE loyalty_points IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS column_name, count(*) FILTER (WHERE total_orders IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS column_name, count(*) FILTER (WHERE avg_order_amount IS NULL OR isnan(avg_order_amount)) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS column_name, count(*) FILTER (WHERE total_payments IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS column_name, count(*) FILTER (WHERE total_deliveries IS NULL) AS nulls FROM customer_agg
UNION ALL SELECT 'product_agg' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS column_name, count(*) FILTER (WHERE stock IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS column_name, count(*) FILTER (WHERE rating IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS column_name, count(*) FILTER (WHERE discount_percent IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS column_name, count(*) FILTER (WHERE return_rate IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'brand' AS column_name, count(*) FILTER (WHERE brand IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS column_name, count(*) FILTER (WHERE total_sold IS NULL) AS nulls FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS column_name, count(*) FILTER (WHERE total_revenue IS NULL) AS nulls FROM product_agg
