, audit AS (
  SELECT 'customers' AS t, reason, customer_id AS k FROM tag_customers WHERE reason IS NOT NULL
  UNION ALL SELECT 'products', reason, product_id FROM tag_products
    WHERE reason IS NOT NULL AND reason <> '(removed without audit)'
  UNION ALL SELECT 'orders', reason, order_id FROM tag_orders
    WHERE reason NOT IN ('(removed without audit)', 'order_date < signup_date')
  UNION ALL SELECT 'orders', x.reason, x.order_id FROM tag_orders x
    JOIN silver_customers c ON x.customer_id = c.customer_id AND x.order_date < c.signup_date
    WHERE x.reason = 'order_date < signup_date'
  UNION ALL SELECT 'payments', reason, payment_id FROM tag_payments WHERE reason <> 'paymnt_date < order_date'
  UNION ALL SELECT 'payments', x.reason, x.payment_id FROM tag_payments x
    JOIN silver_orders o ON x.order_id = o.order_id AND x.paymnt_date < o.order_date
    WHERE x.reason = 'paymnt_date < order_date'
  UNION ALL SELECT 'delivery', reason, delivery_id FROM tag_delivery WHERE reason <> 'deliver_date < paymnt_date'
  UNION ALL SELECT 'delivery', x.reason, x.delivery_id FROM tag_delivery x
    JOIN silver_payments y ON x.order_id = y.order_id AND x.deliver_date < y.paymnt_date
    WHERE x.reason = 'deliver_date < paymnt_date'
)
SELECT 'bronze' AS stage, 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows
UNION ALL SELECT 'bronze' AS stage, 'products' AS table_name, (SELECT count(*) FROM raw_products) AS rows
UNION ALL SELECT 'bronze' AS stage, 'orders' AS table_name, (SELECT count(*) FROM raw_orders) AS rows
UNION ALL SELECT 'bronze' AS stage, 'payments' AS table_name, (SELECT count(*) FROM raw_payments) AS rows
UNION ALL SELECT 'bronze' AS stage, 'delivery' AS table_name, (SELECT count(*) FROM raw_delivery) AS rows
UNION ALL SELECT 'silver', 'customers', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'silver', 'products', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver', 'orders', (SELECT count(*) FROM silver_orders)
UNION ALL SELECT 'silver', 'payments', (SELECT count(*) FROM silver_payments)
UNION ALL SELECT 'silver', 'delivery', (SELECT count(*) FROM silver_delivery)
UNION ALL SELECT 'audit', 'rejected_rows', (SELECT count(*) FROM audit)
UNION ALL SELECT 'gold', 'customer_agg', (SELECT count(*) FROM customer_agg)
UNION ALL SELECT 'gold', 'product_agg', (SELECT count(*) FROM product_agg)
UNION ALL SELECT 'export', 'customer_agg', (SELECT count(*) FROM customer_agg)
UNION ALL SELECT 'export', 'product_agg', (SELECT count(*) FROM product_agg)
