SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'customer_id' AS column_name, customer_id AS value, 'width' AS rule FROM raw_customers WHERE length(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'first_name' AS column_name, first_name AS value, 'width' AS rule FROM raw_customers WHERE length(regexp_replace(first_name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'last_name' AS column_name, last_name AS value, 'width' AS rule FROM raw_customers WHERE length(regexp_replace(last_name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'email' AS column_name, email AS value, 'width' AS rule FROM raw_customers WHERE length(regexp_replace(email, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 100
UNION ALL SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'city' AS column_name, city AS value, 'width' AS rule FROM raw_customers WHERE length(regexp_replace(city, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'age' AS column_name, age AS value, 'fraction' FROM raw_customers WHERE regexp_full_match(regexp_replace(age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) IS NOT NULL AND try_cast(regexp_replace(age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) <> floor(try_cast(regexp_replace(age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)))
UNION ALL SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'customer_satisfaction_score' AS column_name, customer_satisfaction_score AS value, 'fraction' FROM raw_customers WHERE regexp_full_match(regexp_replace(customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) IS NOT NULL AND try_cast(regexp_replace(customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) <> floor(try_cast(regexp_replace(customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)))
UNION ALL SELECT 'customers' AS table_name, NULLIF(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'loyalty_points' AS column_name, loyalty_points AS value, 'fraction' FROM raw_customers WHERE regexp_full_match(regexp_replace(loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) IS NOT NULL AND try_cast(regexp_replace(loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) <> floor(try_cast(regexp_replace(loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)))
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'product_id' AS column_name, product_id AS value, 'width' AS rule FROM raw_products WHERE length(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'name' AS column_name, name AS value, 'width' AS rule FROM raw_products WHERE length(regexp_replace(name, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 150
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'category' AS column_name, category AS value, 'width' AS rule FROM raw_products WHERE length(regexp_replace(category, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'price' AS column_name, price AS value, 'precision' FROM raw_products WHERE regexp_full_match(regexp_replace(price, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(price, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(18,2)) IS NULL
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'stock' AS column_name, stock AS value, 'fraction' FROM raw_products WHERE regexp_full_match(regexp_replace(stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) IS NOT NULL AND try_cast(regexp_replace(stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) <> floor(try_cast(regexp_replace(stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)))
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'rating' AS column_name, rating AS value, 'precision' FROM raw_products WHERE regexp_full_match(regexp_replace(rating, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(rating, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(2,1)) IS NULL
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'discount_percent' AS column_name, discount_percent AS value, 'precision' FROM raw_products WHERE regexp_full_match(regexp_replace(discount_percent, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(discount_percent, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(5,2)) IS NULL
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'return_rate' AS column_name, return_rate AS value, 'precision' FROM raw_products WHERE regexp_full_match(regexp_replace(return_rate, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(return_rate, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(5,2)) IS NULL
UNION ALL SELECT 'products' AS table_name, NULLIF(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'brand' AS column_name, brand AS value, 'width' AS rule FROM raw_products WHERE length(regexp_replace(brand, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'orders' AS table_name, NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'order_id' AS column_name, order_id AS value, 'width' AS rule FROM raw_orders WHERE length(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'orders' AS table_name, NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'customer_id' AS column_name, customer_id AS value, 'width' AS rule FROM raw_orders WHERE length(regexp_replace(customer_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'orders' AS table_name, NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'product_id' AS column_name, product_id AS value, 'width' AS rule FROM raw_orders WHERE length(regexp_replace(product_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'orders' AS table_name, NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'total_amount' AS column_name, total_amount AS value, 'precision' FROM raw_orders WHERE regexp_full_match(regexp_replace(total_amount, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(total_amount, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(18,2)) IS NULL
UNION ALL SELECT 'orders' AS table_name, NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'payment_type' AS column_name, payment_type AS value, 'width' AS rule FROM raw_orders WHERE length(regexp_replace(payment_type, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'orders' AS table_name, NULLIF(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'order_status' AS column_name, order_status AS value, 'width' AS rule FROM raw_orders WHERE length(regexp_replace(order_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'payments' AS table_name, NULLIF(regexp_replace(payment_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'payment_id' AS column_name, payment_id AS value, 'width' AS rule FROM raw_payments WHERE length(regexp_replace(payment_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'payments' AS table_name, NULLIF(regexp_replace(payment_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'order_id' AS column_name, order_id AS value, 'width' AS rule FROM raw_payments WHERE length(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'payments' AS table_name, NULLIF(regexp_replace(payment_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'payment_type' AS column_name, payment_type AS value, 'width' AS rule FROM raw_payments WHERE length(regexp_replace(payment_type, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'payments' AS table_name, NULLIF(regexp_replace(payment_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'payment_status' AS column_name, payment_status AS value, 'width' AS rule FROM raw_payments WHERE length(regexp_replace(payment_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'delivery' AS table_name, NULLIF(regexp_replace(delivery_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'delivery_id' AS column_name, delivery_id AS value, 'width' AS rule FROM raw_delivery WHERE length(regexp_replace(delivery_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'delivery' AS table_name, NULLIF(regexp_replace(delivery_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'order_id' AS column_name, order_id AS value, 'width' AS rule FROM raw_delivery WHERE length(regexp_replace(order_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 16
UNION ALL SELECT 'delivery' AS table_name, NULLIF(regexp_replace(delivery_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'delivery_partner' AS column_name, delivery_partner AS value, 'width' AS rule FROM raw_delivery WHERE length(regexp_replace(delivery_partner, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
UNION ALL SELECT 'delivery' AS table_name, NULLIF(regexp_replace(delivery_id, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '') AS row_key, 'delivery_status' AS column_name, delivery_status AS value, 'width' AS rule FROM raw_delivery WHERE length(regexp_replace(delivery_status, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) > 50
