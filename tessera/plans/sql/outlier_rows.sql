, longv AS (
  SELECT 'customer_agg' AS table_name, row_key, column_name, value FROM (UNPIVOT (SELECT customer_id AS row_key, CAST(age AS DOUBLE) AS age,
    CAST(customer_satisfaction_score AS DOUBLE) AS customer_satisfaction_score, CAST(loyalty_points AS DOUBLE) AS loyalty_points,
    CAST(total_orders AS DOUBLE) AS total_orders, CAST(avg_order_amount AS DOUBLE) AS avg_order_amount,
    CAST(total_payments AS DOUBLE) AS total_payments, CAST(total_deliveries AS DOUBLE) AS total_deliveries FROM customer_agg)
    ON COLUMNS(* EXCLUDE (row_key)) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'product_agg', row_key, column_name, value FROM (UNPIVOT (SELECT product_id AS row_key, CAST(price AS DOUBLE) AS price, CAST(stock AS DOUBLE) AS stock,
    CAST(rating AS DOUBLE) AS rating, CAST(discount_percent AS DOUBLE) AS discount_percent,
    CAST(return_rate AS DOUBLE) AS return_rate, CAST(total_sold AS DOUBLE) AS total_sold,
    CAST(total_revenue AS DOUBLE) AS total_revenue FROM product_agg)
    ON COLUMNS(* EXCLUDE (row_key)) INTO NAME column_name VALUE value)
),
stats AS (SELECT table_name, column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS mn,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3, max(value) AS mx
  FROM longv GROUP BY ALL),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM stats)
SELECT v.table_name, v.row_key, v.column_name, v.value, CASE WHEN v.value < f.low THEN 'low' ELSE 'high' END AS side
FROM longv v JOIN fences f ON v.table_name = f.table_name AND v.column_name = f.column_name
WHERE v.value < f.low OR v.value > f.high
