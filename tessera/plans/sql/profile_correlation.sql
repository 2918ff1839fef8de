SELECT 'customer_agg' AS table_name, 'age' AS col_a, 'age' AS col_b, CASE WHEN var_samp(CAST(age AS DOUBLE)) > 0 THEN 1.0 END AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'age' AS col_a, 'customer_satisfaction_score' AS col_b, corr(CAST(customer_satisfaction_score AS DOUBLE), CAST(age AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'age' AS col_a, 'loyalty_points' AS col_b, corr(CAST(loyalty_points AS DOUBLE), CAST(age AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'age' AS col_a, 'total_orders' AS col_b, corr(CAST(total_orders AS DOUBLE), CAST(age AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'age' AS col_a, 'avg_order_amount' AS col_b, corr(CAST(avg_order_amount AS DOUBLE), CAST(age AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'age' AS col_a, 'total_payments' AS col_b, corr(CAST(total_payments AS DOUBLE), CAST(age AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'age' AS col_a, 'total_deliveries' AS col_b, corr(CAST(total_deliveries AS DOUBLE), CAST(age AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS col_a, 'age' AS col_b, corr(CAST(age AS DOUBLE), CAST(customer_satisfaction_score AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS col_a, 'customer_satisfaction_score' AS col_b, CASE WHEN var_samp(CAST(customer_satisfaction_score AS DOUBLE)) > 0 THEN 1.0 END AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS col_a, 'loyalty_points' AS col_b, corr(CAST(loyalty_points AS DOUBLE), CAST(customer_satisfaction_score AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS col_a, 'total_orders' AS col_b, corr(CAST(total_orders AS DOUBLE), CAST(customer_satisfaction_score AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS col_a, 'avg_order_amount' AS col_b, corr(CAST(avg_order_amount AS DOUBLE), CAST(customer_satisfaction_score AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS col_a, 'total_payments' AS col_b, corr(CAST(total_payments AS DOUBLE), CAST(customer_satisfaction_score AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS col_a, 'total_deliveries' AS col_b, corr(CAST(total_deliveries AS DOUBLE), CAST(customer_satisfaction_score AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS col_a, 'age' AS col_b, corr(CAST(age AS DOUBLE), CAST(loyalty_points AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS col_a, 'customer_satisfaction_score' AS col_b, corr(CAST(customer_satisfaction_score AS DOUBLE), CAST(loyalty_points AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS col_a, 'loyalty_points' AS col_b, CASE WHEN var_samp(CAST(loyalty_points AS DOUBLE)) > 0 THEN 1.0 END AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS col_a, 'total_orders' AS col_b, corr(CAST(total_orders AS DOUBLE), CAST(loyalty_points AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS col_a, 'avg_order_amount' AS col_b, corr(CAST(avg_order_amount AS DOUBLE), CAST(loyalty_points AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS col_a, 'total_payments' AS col_b, corr(CAST(total_payments AS DOUBLE), CAST(loyalty_points AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS col_a, 'total_deliveries' AS col_b, corr(CAST(total_deliveries AS DOUBLE), CAST(loyalty_points AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS col_a, 'age' AS col_b, corr(CAST(age AS DOUBLE), CAST(total_orders AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS col_a, 'customer_satisfaction_score' AS col_b, corr(CAST(customer_satisfaction_score AS DOUBLE), CAST(total_orders AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS col_a, 'loyalty_points' AS col_b, corr(CAST(loyalty_points AS DOUBLE), CAST(total_orders AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS col_a, 'total_orders' AS col_b, CASE WHEN var_samp(CAST(total_orders AS DOUBLE)) > 0 THEN 1.0 END AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS col_a, 'avg_order_amount' AS col_b, corr(CAST(avg_order_amount AS DOUBLE), CAST(total_orders AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS col_a, 'total_payments' AS col_b, corr(CAST(total_payments AS DOUBLE), CAST(total_orders AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS col_a, 'total_deliveries' AS col_b, corr(CAST(total_deliveries AS DOUBLE), CAST(total_orders AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS col_a, 'age' AS col_b, corr(CAST(age AS DOUBLE), CAST(avg_order_amount AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS col_a, 'customer_satisfaction_score' AS col_b, corr(CAST(customer_satisfaction_score AS DOUBLE), CAST(avg_order_amount AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS col_a, 'loyalty_points' AS col_b, corr(CAST(loyalty_points AS DOUBLE), CAST(avg_order_amount AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS col_a, 'total_orders' AS col_b, corr(CAST(total_orders AS DOUBLE), CAST(avg_order_amount AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS col_a, 'avg_order_amount' AS col_b, CASE WHEN var_samp(CAST(avg_order_amount AS DOUBLE)) > 0 THEN 1.0 END AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS col_a, 'total_payments' AS col_b, corr(CAST(total_payments AS DOUBLE), CAST(avg_order_amount AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS col_a, 'total_deliveries' AS col_b, corr(CAST(total_deliveries AS DOUBLE), CAST(avg_order_amount AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS col_a, 'age' AS col_b, corr(CAST(age AS DOUBLE), CAST(total_payments AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS col_a, 'customer_satisfaction_score' AS col_b, corr(CAST(customer_satisfaction_score AS DOUBLE), CAST(total_payments AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS col_a, 'loyalty_points' AS col_b, corr(CAST(loyalty_points AS DOUBLE), CAST(total_payments AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS col_a, 'total_orders' AS col_b, corr(CAST(total_orders AS DOUBLE), CAST(total_payments AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS col_a, 'avg_order_amount' AS col_b, corr(CAST(avg_order_amount AS DOUBLE), CAST(total_payments AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS col_a, 'total_payments' AS col_b, CASE WHEN var_samp(CAST(total_payments AS DOUBLE)) > 0 THEN 1.0 END AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS col_a, 'total_deliveries' AS col_b, corr(CAST(total_deliveries AS DOUBLE), CAST(total_payments AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS col_a, 'age' AS col_b, corr(CAST(age AS DOUBLE), CAST(total_deliveries AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS col_a, 'customer_satisfaction_score' AS col_b, corr(CAST(customer_satisfaction_score AS DOUBLE), CAST(total_deliveries AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS col_a, 'loyalty_points' AS col_b, corr(CAST(loyalty_points AS DOUBLE), CAST(total_deliveries AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS col_a, 'total_orders' AS col_b, corr(CAST(total_orders AS DOUBLE), CAST(total_deliveries AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS col_a, 'avg_order_amount' AS col_b, corr(CAST(avg_order_amount AS DOUBLE), CAST(total_deliveries AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS col_a, 'total_payments' AS col_b, corr(CAST(total_payments AS DOUBLE), CAST(total_deliveries AS DOUBLE)) AS r FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS col_a, 'total_deliveries' AS col_b, CASE WHEN var_samp(CAST(total_deliveries AS DOUBLE)) > 0 THEN 1.0 END AS r FROM customer_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS col_a, 'price' AS col_b, CASE WHEN var_samp(CAST(price AS DOUBLE)) > 0 THEN 1.0 END AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS col_a, 'stock' AS col_b, corr(CAST(stock AS DOUBLE), CAST(price AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS col_a, 'rating' AS col_b, corr(CAST(rating AS DOUBLE), CAST(price AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS col_a, 'discount_percent' AS col_b, corr(CAST(discount_percent AS DOUBLE), CAST(price AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS col_a, 'return_rate' AS col_b, corr(CAST(return_rate AS DOUBLE), CAST(price AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS col_a, 'total_sold' AS col_b, corr(CAST(total_sold AS DOUBLE), CAST(price AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS col_a, 'total_revenue' AS col_b, corr(CAST(total_revenue AS DOUBLE), CAST(price AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS col_a, 'price' AS col_b, corr(CAST(price AS DOUBLE), CAST(stock AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS col_a, 'stock' AS col_b, CASE WHEN var_samp(CAST(stock AS DOUBLE)) > 0 THEN 1.0 END AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS col_a, 'rating' AS col_b, corr(CAST(rating AS DOUBLE), CAST(stock AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS col_a, 'discount_percent' AS col_b, corr(CAST(discount_percent AS DOUBLE), CAST(stock AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS col_a, 'return_rate' AS col_b, corr(CAST(return_rate AS DOUBLE), CAST(stock AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS col_a, 'total_sold' AS col_b, corr(CAST(total_sold AS DOUBLE), CAST(stock AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS col_a, 'total_revenue' AS col_b, corr(CAST(total_revenue AS DOUBLE), CAST(stock AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS col_a, 'price' AS col_b, corr(CAST(price AS DOUBLE), CAST(rating AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS col_a, 'stock' AS col_b, corr(CAST(stock AS DOUBLE), CAST(rating AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS col_a, 'rating' AS col_b, CASE WHEN var_samp(CAST(rating AS DOUBLE)) > 0 THEN 1.0 END AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS col_a, 'discount_percent' AS col_b, corr(CAST(discount_percent AS DOUBLE), CAST(rating AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS col_a, 'return_rate' AS col_b, corr(CAST(return_rate AS DOUBLE), CAST(rating AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS col_a, 'total_sold' AS col_b, corr(CAST(total_sold AS DOUBLE), CAST(rating AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS col_a, 'total_revenue' AS col_b, corr(CAST(total_revenue AS DOUBLE), CAST(rating AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS col_a, 'price' AS col_b, corr(CAST(price AS DOUBLE), CAST(discount_percent AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS col_a, 'stock' AS col_b, corr(CAST(stock AS DOUBLE), CAST(discount_percent AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS col_a, 'rating' AS col_b, corr(CAST(rating AS DOUBLE), CAST(discount_percent AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS col_a, 'discount_percent' AS col_b, CASE WHEN var_samp(CAST(discount_percent AS DOUBLE)) > 0 THEN 1.0 END AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS col_a, 'return_rate' AS col_b, corr(CAST(return_rate AS DOUBLE), CAST(discount_percent AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS col_a, 'total_sold' AS col_b, corr(CAST(total_sold AS DOUBLE), CAST(discount_percent AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS col_a, 'total_revenue' AS col_b, corr(CAST(total_revenue AS DOUBLE), CAST(discount_percent AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS col_a, 'price' AS col_b, corr(CAST(price AS DOUBLE), CAST(return_rate AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS col_a, 'stock' AS col_b, corr(CAST(stock AS DOUBLE), CAST(return_rate AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS col_a, 'rating' AS col_b, corr(CAST(rating AS DOUBLE), CAST(return_rate AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS col_a, 'discount_percent' AS col_b, corr(CAST(discount_percent AS DOUBLE), CAST(return_rate AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS col_a, 'return_rate' AS col_b, CASE WHEN var_samp(CAST(return_rate AS DOUBLE)) > 0 THEN 1.0 END AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS col_a, 'total_sold' AS col_b, corr(CAST(total_sold AS DOUBLE), CAST(return_rate AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS col_a, 'total_revenue' AS col_b, corr(CAST(total_revenue AS DOUBLE), CAST(return_rate AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS col_a, 'price' AS col_b, corr(CAST(price AS DOUBLE), CAST(total_sold AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS col_a, 'stock' AS col_b, corr(CAST(stock AS DOUBLE), CAST(total_sold AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS col_a, 'rating' AS col_b, corr(CAST(rating AS DOUBLE), CAST(total_sold AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS col_a, 'discount_percent' AS col_b, corr(CAST(discount_percent AS DOUBLE), CAST(total_sold AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS col_a, 'return_rate' AS col_b, corr(CAST(return_rate AS DOUBLE), CAST(total_sold AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS col_a, 'total_sold' AS col_b, CASE WHEN var_samp(CAST(total_sold AS DOUBLE)) > 0 THEN 1.0 END AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS col_a, 'total_revenue' AS col_b, corr(CAST(total_revenue AS DOUBLE), CAST(total_sold AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS col_a, 'price' AS col_b, corr(CAST(price AS DOUBLE), CAST(total_revenue AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS col_a, 'stock' AS col_b, corr(CAST(stock AS DOUBLE), CAST(total_revenue AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS col_a, 'rating' AS col_b, corr(CAST(rating AS DOUBLE), CAST(total_revenue AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS col_a, 'discount_percent' AS col_b, corr(CAST(discount_percent AS DOUBLE), CAST(total_revenue AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS col_a, 'return_rate' AS col_b, corr(CAST(return_rate AS DOUBLE), CAST(total_revenue AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS col_a, 'total_sold' AS col_b, corr(CAST(total_sold AS DOUBLE), CAST(total_revenue AS DOUBLE)) AS r FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS col_a, 'total_revenue' AS col_b, CASE WHEN var_samp(CAST(total_revenue AS DOUBLE)) > 0 THEN 1.0 END AS r FROM product_agg
