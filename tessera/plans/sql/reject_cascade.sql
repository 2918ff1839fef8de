, bad AS (SELECT DISTINCT customer_id FROM tag_customers WHERE reason = 'Invalid age'),
bad_orders AS (SELECT o.order_id, o.customer_id FROM st_orders o JOIN bad b ON o.customer_id = b.customer_id WHERE o.order_id IS NOT NULL)
SELECT b.customer_id, 'Invalid age' AS reason,
  (SELECT count(*) FROM bad_orders o WHERE o.customer_id = b.customer_id) AS orders,
  (SELECT count(*) FROM st_payments y JOIN (SELECT DISTINCT order_id, customer_id FROM bad_orders) o ON y.order_id = o.order_id
     WHERE o.customer_id = b.customer_id AND y.payment_id IS NOT NULL) AS payments,
  (SELECT count(*) FROM st_delivery d JOIN (SELECT DISTINCT order_id, customer_id FROM bad_orders) o ON d.order_id = o.order_id
     WHERE o.customer_id = b.customer_id AND d.delivery_id IS NOT NULL) AS deliveries
FROM bad b
