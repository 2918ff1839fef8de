, m AS (SELECT date_trunc('month', order_date)::DATE AS month, 1 AS o, 0 AS d FROM silver_orders WHERE order_date IS NOT NULL
  UNION ALL SELECT date_trunc('month', deliver_date)::DATE, 0, 1 FROM silver_delivery
  WHERE deliver_date IS NOT NULL AND delivery_status = 'Delivered')
SELECT month, sum(o) AS orders, sum(d) AS delivered FROM m GROUP BY month
