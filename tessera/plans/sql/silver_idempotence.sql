SELECT 'customers' AS table_name, count(*) AS rows_in, count(*) AS rows_valid, 0 AS rows_rejected, 0 AS rows_dropped FROM silver_customers
UNION ALL SELECT 'products' AS table_name, count(*) AS rows_in, count(*) AS rows_valid, 0 AS rows_rejected, 0 AS rows_dropped FROM silver_products
UNION ALL SELECT 'orders' AS table_name, count(*) AS rows_in, count(*) AS rows_valid, 0 AS rows_rejected, 0 AS rows_dropped FROM silver_orders
UNION ALL SELECT 'payments' AS table_name, count(*) AS rows_in, count(*) AS rows_valid, 0 AS rows_rejected, 0 AS rows_dropped FROM silver_payments
UNION ALL SELECT 'delivery' AS table_name, count(*) AS rows_in, count(*) AS rows_valid, 0 AS rows_rejected, 0 AS rows_dropped FROM silver_delivery
