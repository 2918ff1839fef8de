, g AS (SELECT table_name, reason, CAST(json(row_data) AS VARCHAR) AS payload, count(*) AS times, min(id) AS first_id,
  min(created_at) AS first_logged, max(created_at) AS last_logged FROM quarantine_log GROUP BY ALL HAVING count(*) >= 2)
SELECT first_id, table_name, reason,
  json_extract_string(payload, '$.' || CASE table_name WHEN 'customers' THEN 'customer_id' WHEN 'products' THEN 'product_id'
    WHEN 'orders' THEN 'order_id' WHEN 'payments' THEN 'payment_id' ELSE 'delivery_id' END) AS row_key,
  times, first_logged, last_logged FROM g
