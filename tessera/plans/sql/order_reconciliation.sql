, paid AS (SELECT order_id, count(*) AS n FROM silver_payments WHERE payment_status = 'Success' AND NOT refund_flag GROUP BY 1),
goods AS (SELECT order_id, count(*) FILTER (delivery_status = 'Delivered') AS d, count(*) FILTER (delivery_status = 'Returned') AS r FROM silver_delivery GROUP BY 1),
o AS (SELECT x.*, COALESCE(order_status = 'Cancelled', false) OR cancellation_flag AS cancelled, COALESCE(p.n, 0) AS paid, COALESCE(g.d, 0) AS delivered, COALESCE(g.r, 0) AS returned
  FROM silver_orders x LEFT JOIN paid p USING (order_id) LEFT JOIN goods g USING (order_id)),
found AS (SELECT *, 'cancelled_paid' AS issue FROM o WHERE cancelled AND paid > 0
  UNION ALL SELECT *, 'cancelled_delivered' FROM o WHERE cancelled AND delivered > 0
  UNION ALL SELECT *, 'delivered_unpaid' FROM o WHERE delivered > 0 AND paid = 0
  UNION ALL SELECT *, 'paid_twice' FROM o WHERE paid > 1
  UNION ALL SELECT *, 'returned_paid' FROM o WHERE returned > 0 AND delivered = 0 AND paid > 0)
SELECT order_id, customer_id, order_date, total_amount, issue, paid, delivered, returned FROM found
