-- DuckDB reference definitions of the bronze, silver and gold tables, written
-- independently of the Spark plans: raw tabs typed, stripped, tagged by the ordered
-- rules, and aggregated. Each query's reference SQL continues this WITH clause.
WITH
raw_customers AS (SELECT DISTINCT customer_id, first_name, last_name, email, city, signup_date, age, customer_satisfaction_score, loyalty_points FROM shop_customers),
bronze_customers AS (SELECT
  CASE WHEN length(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN customer_id END AS customer_id,
  CASE WHEN length(regexp_replace(first_name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN first_name END AS first_name,
  CASE WHEN length(regexp_replace(last_name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN last_name END AS last_name,
  CASE WHEN length(regexp_replace(email, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN email END AS email,
  CASE WHEN length(regexp_replace(city, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN city END AS city,
  COALESCE(CASE WHEN regexp_full_match(regexp_replace(signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(regexp_replace(signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(regexp_replace(signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S')::DATE END) AS signup_date,
  CASE WHEN regexp_full_match(regexp_replace(age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) = floor(try_cast(regexp_replace(age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10))) THEN try_cast(try_cast(regexp_replace(age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) AS INTEGER) END AS age,
  CASE WHEN regexp_full_match(regexp_replace(customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) = floor(try_cast(regexp_replace(customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10))) THEN try_cast(try_cast(regexp_replace(customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) AS INTEGER) END AS customer_satisfaction_score,
  CASE WHEN regexp_full_match(regexp_replace(loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) = floor(try_cast(regexp_replace(loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10))) THEN try_cast(try_cast(regexp_replace(loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) AS INTEGER) END AS loyalty_points
FROM raw_customers),
st_customers AS (SELECT NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS customer_id, NULLIF(regexp_replace(first_name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS first_name, NULLIF(regexp_replace(last_name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS last_name, NULLIF(regexp_replace(email, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS email, NULLIF(regexp_replace(city, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS city, signup_date, age, customer_satisfaction_score, loyalty_points FROM bronze_customers),
raw_products AS (SELECT DISTINCT product_id, name, category, price, stock, rating, discount_percent, return_rate, brand FROM shop_products),
bronze_products AS (SELECT
  CASE WHEN length(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN product_id END AS product_id,
  CASE WHEN length(regexp_replace(name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN name END AS name,
  CASE WHEN length(regexp_replace(category, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN category END AS category,
  CASE WHEN regexp_full_match(regexp_replace(price, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(price, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(18,2)) END AS price,
  CASE WHEN regexp_full_match(regexp_replace(stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) = floor(try_cast(regexp_replace(stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10))) THEN try_cast(try_cast(regexp_replace(stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) AS INTEGER) END AS stock,
  CASE WHEN regexp_full_match(regexp_replace(rating, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(rating, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(2,1)) END AS rating,
  CASE WHEN regexp_full_match(regexp_replace(discount_percent, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(discount_percent, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(5,2)) END AS discount_percent,
  CASE WHEN regexp_full_match(regexp_replace(return_rate, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(return_rate, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(5,2)) END AS return_rate,
  CASE WHEN length(regexp_replace(brand, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN brand END AS brand
FROM raw_products),
st_products AS (SELECT NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS product_id, NULLIF(regexp_replace(name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS name, NULLIF(regexp_replace(category, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS category, price, stock, rating, discount_percent, return_rate, NULLIF(regexp_replace(brand, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS brand FROM bronze_products),
raw_orders AS (SELECT DISTINCT order_id, customer_id, product_id, order_date, total_amount, payment_type, order_status, repeat_customer, cancellation_flag FROM shop_orders),
bronze_orders AS (SELECT
  CASE WHEN length(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN order_id END AS order_id,
  CASE WHEN length(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN customer_id END AS customer_id,
  CASE WHEN length(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN product_id END AS product_id,
  COALESCE(CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S')::DATE END) AS order_date,
  CASE WHEN regexp_full_match(regexp_replace(total_amount, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(total_amount, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(18,2)) END AS total_amount,
  CASE WHEN length(regexp_replace(payment_type, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN payment_type END AS payment_type,
  CASE WHEN length(regexp_replace(order_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN order_status END AS order_status,
  COALESCE((CASE WHEN regexp_full_match(regexp_replace(repeat_customer, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(repeat_customer, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) = 1 END) OR lower(regexp_replace(repeat_customer, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) = 'true', false) AS repeat_customer,
  COALESCE((CASE WHEN regexp_full_match(regexp_replace(cancellation_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(cancellation_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) = 1 END) OR lower(regexp_replace(cancellation_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) = 'true', false) AS cancellation_flag
FROM raw_orders),
st_orders AS (SELECT NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS order_id, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS customer_id, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS product_id, order_date, total_amount, NULLIF(regexp_replace(payment_type, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS payment_type, NULLIF(regexp_replace(order_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS order_status, repeat_customer, cancellation_flag FROM bronze_orders),
raw_payments AS (SELECT DISTINCT payment_id, order_id, paymnt_date, payment_type, payment_status, refund_flag FROM shop_payments),
bronze_payments AS (SELECT
  CASE WHEN length(regexp_replace(payment_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN payment_id END AS payment_id,
  CASE WHEN length(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN order_id END AS order_id,
  COALESCE(CASE WHEN regexp_full_match(regexp_replace(paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(regexp_replace(paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(regexp_replace(paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S')::DATE END) AS paymnt_date,
  CASE WHEN length(regexp_replace(payment_type, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN payment_type END AS payment_type,
  CASE WHEN length(regexp_replace(payment_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN payment_status END AS payment_status,
  COALESCE((CASE WHEN regexp_full_match(regexp_replace(refund_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(regexp_replace(refund_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) = 1 END) OR lower(regexp_replace(refund_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) = 'true', false) AS refund_flag
FROM raw_payments),
st_payments AS (SELECT NULLIF(regexp_replace(payment_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS payment_id, NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS order_id, paymnt_date, NULLIF(regexp_replace(payment_type, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS payment_type, NULLIF(regexp_replace(payment_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS payment_status, refund_flag FROM bronze_payments),
raw_delivery AS (SELECT DISTINCT delivery_id, order_id, deliver_date, delivery_partner, delivery_status, customer_feedback FROM shop_deliveries),
bronze_delivery AS (SELECT
  CASE WHEN length(regexp_replace(delivery_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN delivery_id END AS delivery_id,
  CASE WHEN length(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN order_id END AS order_id,
  COALESCE(CASE WHEN regexp_full_match(regexp_replace(deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(regexp_replace(deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(regexp_replace(deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S')::DATE END) AS deliver_date,
  CASE WHEN length(regexp_replace(delivery_partner, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN delivery_partner END AS delivery_partner,
  CASE WHEN length(regexp_replace(delivery_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN delivery_status END AS delivery_status,
  CASE WHEN length(regexp_replace(customer_feedback, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 0 THEN customer_feedback END AS customer_feedback
FROM raw_delivery),
st_delivery AS (SELECT NULLIF(regexp_replace(delivery_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS delivery_id, NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS order_id, deliver_date, NULLIF(regexp_replace(delivery_partner, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS delivery_partner, NULLIF(regexp_replace(delivery_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS delivery_status, NULLIF(regexp_replace(customer_feedback, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS customer_feedback FROM bronze_delivery),
tag_customers AS (SELECT x.*, CASE WHEN customer_id IS NULL THEN 'NULL customer_id'
  WHEN age < 0 OR age > 100 THEN 'Invalid age' END AS reason FROM st_customers x),
silver_customers AS (SELECT x.customer_id, x.first_name, x.last_name, x.email, x.city, x.signup_date, x.age, x.customer_satisfaction_score, x.loyalty_points FROM tag_customers x WHERE reason IS NULL),
tag_products AS (SELECT x.*, CASE WHEN product_id IS NULL THEN 'NULL product_id'
  WHEN price IS NULL THEN '(removed without audit)' WHEN price <= 0 THEN 'Invalid price'
  WHEN stock IS NULL THEN '(removed without audit)' WHEN stock < 0 THEN 'Invalid stock' END AS reason FROM st_products x),
silver_products AS (SELECT x.product_id, x.name, x.category, x.price, x.stock, x.rating, x.discount_percent, x.return_rate, x.brand FROM tag_products x WHERE reason IS NULL),
parent_customers AS (SELECT customer_id, max(signup_date) AS pdate FROM silver_customers GROUP BY customer_id),
tag_orders AS (SELECT x.order_id, x.customer_id, x.product_id, x.order_date, x.total_amount, x.payment_type, x.order_status, x.repeat_customer, x.cancellation_flag, p.pdate, CASE WHEN x.order_id IS NULL THEN 'NULL order_id'
  WHEN p.customer_id IS NULL THEN 'Invalid customer_id FK'
  WHEN x.total_amount IS NULL THEN '(removed without audit)' WHEN x.total_amount <= 0 THEN 'Invalid total_amount'
  WHEN x.order_date < p.pdate THEN 'order_date < signup_date' END AS reason
  FROM st_orders x LEFT JOIN parent_customers p ON x.customer_id = p.customer_id),
silver_orders AS (SELECT x.order_id, x.customer_id, x.product_id, x.order_date, x.total_amount, x.payment_type, x.order_status, x.repeat_customer, x.cancellation_flag FROM tag_orders x WHERE reason IS NULL),
parent_orders AS (SELECT order_id, max(order_date) AS pdate FROM silver_orders GROUP BY order_id),
tag_payments AS (SELECT x.payment_id, x.order_id, x.paymnt_date, x.payment_type, x.payment_status, x.refund_flag, p.pdate, CASE WHEN x.payment_id IS NULL THEN 'NULL payment_id'
  WHEN p.order_id IS NULL THEN 'Invalid order_id FK'
  WHEN x.paymnt_date < p.pdate THEN 'paymnt_date < order_date' END AS reason
  FROM st_payments x LEFT JOIN parent_orders p ON x.order_id = p.order_id),
silver_payments AS (SELECT x.payment_id, x.order_id, x.paymnt_date, x.payment_type, x.payment_status, x.refund_flag FROM tag_payments x WHERE reason IS NULL),
parent_paid AS (SELECT o.order_id, max(y.paymnt_date) AS pdate FROM (SELECT DISTINCT order_id FROM silver_orders) o
  LEFT JOIN silver_payments y ON y.order_id = o.order_id GROUP BY o.order_id),
tag_delivery AS (SELECT x.delivery_id, x.order_id, x.deliver_date, x.delivery_partner, x.delivery_status, x.customer_feedback, p.pdate, CASE WHEN x.delivery_id IS NULL THEN 'NULL delivery_id'
  WHEN p.order_id IS NULL THEN 'Invalid order_id FK'
  WHEN x.deliver_date < p.pdate THEN 'deliver_date < paymnt_date' END AS reason
  FROM st_delivery x LEFT JOIN parent_paid p ON x.order_id = p.order_id),
silver_delivery AS (SELECT x.delivery_id, x.order_id, x.deliver_date, x.delivery_partner, x.delivery_status, x.customer_feedback FROM tag_delivery x WHERE reason IS NULL),
ord_c AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS amt FROM silver_orders GROUP BY customer_id),
links AS (SELECT DISTINCT order_id, customer_id FROM silver_orders),
pay_c AS (SELECT l.customer_id, count(*) AS n FROM silver_payments y JOIN links l ON y.order_id = l.order_id GROUP BY l.customer_id),
del_c AS (SELECT l.customer_id, count(*) AS n FROM silver_delivery d JOIN links l ON d.order_id = l.order_id GROUP BY l.customer_id),
customer_agg AS (SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city, c.signup_date,
  COALESCE(c.age, 0) AS age, COALESCE(c.customer_satisfaction_score, 0) AS customer_satisfaction_score,
  COALESCE(c.loyalty_points, 0) AS loyalty_points, COALESCE(o.n, 0) AS total_orders,
  COALESCE(CAST(o.amt AS DOUBLE) / o.n, 0.0) AS avg_order_amount, COALESCE(p.n, 0) AS total_payments,
  COALESCE(d.n, 0) AS total_deliveries
  FROM silver_customers c LEFT JOIN ord_c o ON c.customer_id = o.customer_id
  LEFT JOIN pay_c p ON c.customer_id = p.customer_id LEFT JOIN del_c d ON c.customer_id = d.customer_id),
sales AS (SELECT product_id, count(*) AS n, sum(total_amount) AS amt FROM silver_orders WHERE product_id IS NOT NULL GROUP BY product_id),
product_agg AS (SELECT x.*, COALESCE(s.n, 0) AS total_sold, CAST(COALESCE(s.amt, 0) AS DECIMAL(28,2)) AS total_revenue
  FROM silver_products x LEFT JOIN sales s ON x.product_id = s.product_id)
