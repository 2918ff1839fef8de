SELECT 'customer_agg' AS table_name, 'customer_id' AS column_name, 1 AS position, 'string' AS data_type, count(customer_id) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'first_name' AS column_name, 2 AS position, 'string' AS data_type, count(first_name) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'last_name' AS column_name, 3 AS position, 'string' AS data_type, count(last_name) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'email' AS column_name, 4 AS position, 'string' AS data_type, count(email) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'city' AS column_name, 5 AS position, 'string' AS data_type, count(city) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'signup_date' AS column_name, 6 AS position, 'date' AS data_type, count(signup_date) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'age' AS column_name, 7 AS position, 'int' AS data_type, count(age) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'customer_satisfaction_score' AS column_name, 8 AS position, 'int' AS data_type, count(customer_satisfaction_score) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'loyalty_points' AS column_name, 9 AS position, 'int' AS data_type, count(loyalty_points) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_orders' AS column_name, 10 AS position, 'bigint' AS data_type, count(total_orders) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'avg_order_amount' AS column_name, 11 AS position, 'double' AS data_type, count(avg_order_amount) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_payments' AS column_name, 12 AS position, 'bigint' AS data_type, count(total_payments) AS non_null FROM customer_agg
UNION ALL SELECT 'customer_agg' AS table_name, 'total_deliveries' AS column_name, 13 AS position, 'bigint' AS data_type, count(total_deliveries) AS non_null FROM customer_agg
UNION ALL SELECT 'product_agg' AS table_name, 'product_id' AS column_name, 1 AS position, 'string' AS data_type, count(product_id) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'name' AS column_name, 2 AS position, 'string' AS data_type, count(name) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'category' AS column_name, 3 AS position, 'string' AS data_type, count(category) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'price' AS column_name, 4 AS position, 'decimal(18,2)' AS data_type, count(price) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'stock' AS column_name, 5 AS position, 'int' AS data_type, count(stock) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'rating' AS column_name, 6 AS position, 'decimal(2,1)' AS data_type, count(rating) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'discount_percent' AS column_name, 7 AS position, 'decimal(5,2)' AS data_type, count(discount_percent) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'return_rate' AS column_name, 8 AS position, 'decimal(5,2)' AS data_type, count(return_rate) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'brand' AS column_name, 9 AS position, 'string' AS data_type, count(brand) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_sold' AS column_name, 10 AS position, 'bigint' AS data_type, count(total_sold) AS non_null FROM product_agg
UNION ALL SELECT 'product_agg' AS table_name, 'total_revenue' AS column_name, 11 AS position, 'decimal(28,2)' AS data_type, count(total_revenue) AS non_null FROM product_agg
