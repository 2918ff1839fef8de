, today AS (SELECT 'customers' AS table_name, customer_id AS row_key, reason FROM tag_customers UNION ALL SELECT 'products' AS table_name, product_id AS row_key, reason FROM tag_products UNION ALL SELECT 'orders' AS table_name, order_id AS row_key, reason FROM tag_orders UNION ALL SELECT 'payments' AS table_name, payment_id AS row_key, reason FROM tag_payments UNION ALL SELECT 'delivery' AS table_name, delivery_id AS row_key, reason FROM tag_delivery),
logged AS (SELECT table_name, id, reason, regexp_replace(CASE table_name WHEN 'customers' THEN row_data->>'$.customer_id' WHEN 'products' THEN row_data->>'$.product_id' WHEN 'orders' THEN row_data->>'$.order_id' WHEN 'payments' THEN row_data->>'$.payment_id' WHEN 'delivery' THEN row_data->>'$.delivery_id' END, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS row_key
  FROM (SELECT * FROM quarantine_log WHERE json_valid(row_data)) WHERE json_type(row_data) = 'OBJECT'),
keys AS (SELECT table_name, row_key, count(*) AS times, arg_max(reason, id) AS last_reason FROM logged WHERE row_key <> '' GROUP BY 1, 2),
now_ AS (SELECT table_name, row_key, min(reason) FILTER (reason <> '(removed without audit)') AS why, count(*) FILTER (reason = '(removed without audit)') AS dropped
  FROM today WHERE row_key IS NOT NULL GROUP BY 1, 2)
SELECT k.table_name, k.row_key, k.times, k.last_reason,
  CASE WHEN n.row_key IS NULL THEN 'gone' WHEN n.why IS NOT NULL THEN 'rejected' WHEN n.dropped > 0 THEN 'dropped' ELSE 'fixed' END AS status, n.why AS current_reason
FROM keys k LEFT JOIN now_ n ON n.table_name = k.table_name AND n.row_key = k.row_key
