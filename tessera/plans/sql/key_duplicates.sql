, keyed AS (
  SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS k FROM raw_customers
  UNION ALL SELECT 'products', NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') FROM raw_products
  UNION ALL SELECT 'orders', NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') FROM raw_orders
  UNION ALL SELECT 'payments', NULLIF(regexp_replace(payment_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') FROM raw_payments
  UNION ALL SELECT 'delivery', NULLIF(regexp_replace(delivery_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') FROM raw_delivery
)
SELECT table_name, k AS key_value, count(*) AS rows FROM keyed WHERE k IS NOT NULL GROUP BY table_name, k HAVING count(*) >= 2
