SELECT 'customer_agg' AS table_name, count(*) AS rows, 13 AS columns FROM customer_agg
UNION ALL SELECT 'product_agg', count(*), 11 FROM product_agg
