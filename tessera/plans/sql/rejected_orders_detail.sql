SELECT id, reason, created_at, json_extract_string(row_data, '$.order_id') AS order_id,
  json_extract_string(row_data, '$.customer_id') AS customer_id, json_extract_string(row_data, '$.product_id') AS product_id,
  try_strptime(json_extract_string(row_data, '$.order_date'), '%Y-%m-%d')::DATE AS order_date,
  try_strptime(json_extract_string(row_data, '$.signup_date'), '%Y-%m-%d')::DATE AS signup_date,
  CASE WHEN json_type(row_data, '$.total_amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    THEN CAST(json_extract(row_data, '$.total_amount') AS DECIMAL(18,2)) END AS total_amount
FROM quarantine_log WHERE table_name = 'orders'
