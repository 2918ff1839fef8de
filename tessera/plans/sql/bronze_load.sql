SELECT 'customers' AS table_name, (SELECT count(*) FROM shop_customers) AS rows_read, (SELECT count(*) FROM raw_customers) AS rows_loaded
UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM shop_products) AS rows_read, (SELECT count(*) FROM raw_products) AS rows_loaded
UNION ALL SELECT 'orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read, (SELECT count(*) FROM raw_orders) AS rows_loaded
UNION ALL SELECT 'payments' AS table_name, (SELECT count(*) FROM shop_payments) AS rows_read, (SELECT count(*) FROM raw_payments) AS rows_loaded
UNION ALL SELECT 'delivery' AS table_name, (SELECT count(*) FROM shop_deliveries) AS rows_read, (SELECT count(*) FROM raw_delivery) AS rows_loaded
