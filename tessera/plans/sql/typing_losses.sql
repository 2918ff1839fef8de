, lost AS (
SELECT 'customers' AS table_name, 'signup_date' AS column_name, regexp_replace(r.signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_customers r WHERE regexp_replace(r.signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND COALESCE(CASE WHEN regexp_full_match(regexp_replace(r.signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(r.signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(regexp_replace(r.signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(r.signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y') END, CASE WHEN regexp_full_match(regexp_replace(r.signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.signup_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END) IS NULL
UNION ALL SELECT 'customers' AS table_name, 'age' AS column_name, regexp_replace(r.age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_customers r WHERE regexp_replace(r.age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT (regexp_full_match(regexp_replace(r.age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) AND NOT (regexp_full_match(regexp_replace(r.age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) <> floor(try_cast(regexp_replace(r.age, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10))))
UNION ALL SELECT 'customers' AS table_name, 'customer_satisfaction_score' AS column_name, regexp_replace(r.customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_customers r WHERE regexp_replace(r.customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT (regexp_full_match(regexp_replace(r.customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) AND NOT (regexp_full_match(regexp_replace(r.customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) <> floor(try_cast(regexp_replace(r.customer_satisfaction_score, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10))))
UNION ALL SELECT 'customers' AS table_name, 'loyalty_points' AS column_name, regexp_replace(r.loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_customers r WHERE regexp_replace(r.loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT (regexp_full_match(regexp_replace(r.loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) AND NOT (regexp_full_match(regexp_replace(r.loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) <> floor(try_cast(regexp_replace(r.loyalty_points, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10))))
UNION ALL SELECT 'products' AS table_name, 'price' AS column_name, regexp_replace(r.price, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_products r WHERE regexp_replace(r.price, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(r.price, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
UNION ALL SELECT 'products' AS table_name, 'stock' AS column_name, regexp_replace(r.stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_products r WHERE regexp_replace(r.stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT (regexp_full_match(regexp_replace(r.stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) BETWEEN -2147483648 AND 2147483647) AND NOT (regexp_full_match(regexp_replace(r.stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10)) <> floor(try_cast(regexp_replace(r.stock, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DECIMAL(38,10))))
UNION ALL SELECT 'products' AS table_name, 'rating' AS column_name, regexp_replace(r.rating, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_products r WHERE regexp_replace(r.rating, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(r.rating, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
UNION ALL SELECT 'products' AS table_name, 'discount_percent' AS column_name, regexp_replace(r.discount_percent, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_products r WHERE regexp_replace(r.discount_percent, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(r.discount_percent, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
UNION ALL SELECT 'products' AS table_name, 'return_rate' AS column_name, regexp_replace(r.return_rate, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_products r WHERE regexp_replace(r.return_rate, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(r.return_rate, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
UNION ALL SELECT 'orders' AS table_name, 'order_date' AS column_name, regexp_replace(r.order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_orders r WHERE regexp_replace(r.order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND COALESCE(CASE WHEN regexp_full_match(regexp_replace(r.order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(r.order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(regexp_replace(r.order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(r.order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y') END, CASE WHEN regexp_full_match(regexp_replace(r.order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.order_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END) IS NULL
UNION ALL SELECT 'orders' AS table_name, 'total_amount' AS column_name, regexp_replace(r.total_amount, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_orders r WHERE regexp_replace(r.total_amount, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(r.total_amount, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
UNION ALL SELECT 'orders' AS table_name, 'repeat_customer' AS column_name, regexp_replace(r.repeat_customer, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_orders r WHERE regexp_replace(r.repeat_customer, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT (regexp_full_match(regexp_replace(r.repeat_customer, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.repeat_customer, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) IN (0, 1)) AND lower(regexp_replace(r.repeat_customer, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) NOT IN ('true', 'false')
UNION ALL SELECT 'orders' AS table_name, 'cancellation_flag' AS column_name, regexp_replace(r.cancellation_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_orders r WHERE regexp_replace(r.cancellation_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT (regexp_full_match(regexp_replace(r.cancellation_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.cancellation_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) IN (0, 1)) AND lower(regexp_replace(r.cancellation_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) NOT IN ('true', 'false')
UNION ALL SELECT 'payments' AS table_name, 'paymnt_date' AS column_name, regexp_replace(r.paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_payments r WHERE regexp_replace(r.paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND COALESCE(CASE WHEN regexp_full_match(regexp_replace(r.paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(r.paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(regexp_replace(r.paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(r.paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y') END, CASE WHEN regexp_full_match(regexp_replace(r.paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.paymnt_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END) IS NULL
UNION ALL SELECT 'payments' AS table_name, 'refund_flag' AS column_name, regexp_replace(r.refund_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_payments r WHERE regexp_replace(r.refund_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND NOT (regexp_full_match(regexp_replace(r.refund_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND try_cast(regexp_replace(r.refund_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS DOUBLE) IN (0, 1)) AND lower(regexp_replace(r.refund_flag, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g')) NOT IN ('true', 'false')
UNION ALL SELECT 'delivery' AS table_name, 'deliver_date' AS column_name, regexp_replace(r.deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS value FROM raw_delivery r WHERE regexp_replace(r.deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> '' AND COALESCE(CASE WHEN regexp_full_match(regexp_replace(r.deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(r.deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%Y-%m-%d') END, CASE WHEN regexp_full_match(regexp_replace(r.deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(regexp_replace(r.deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y') END, CASE WHEN regexp_full_match(regexp_replace(r.deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(r.deliver_date, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S') END) IS NULL)
SELECT table_name, column_name, value, count(*) AS cells FROM lost GROUP BY ALL
