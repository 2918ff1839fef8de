, longv AS (
  SELECT 'customer_agg' AS table_name, column_name, value FROM (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age,
    CAST(customer_satisfaction_score AS DOUBLE) AS customer_satisfaction_score, CAST(loyalty_points AS DOUBLE) AS loyalty_points,
    CAST(total_orders AS DOUBLE) AS total_orders, CAST(avg_order_amount AS DOUBLE) AS avg_order_amount,
    CAST(total_payments AS DOUBLE) AS total_payments, CAST(total_deliveries AS DOUBLE) AS total_deliveries FROM customer_agg)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'product_agg', column_name, value FROM (UNPIVOT (SELECT CAST(price AS DOUBLE) AS price, CAST(stock AS DOUBLE) AS stock,
    CAST(rating AS DOUBLE) AS rating, CAST(discount_percent AS DOUBLE) AS discount_percent,
    CAST(return_rate AS DOUBLE) AS return_rate, CAST(total_sold AS DOUBLE) AS total_sold,
    CAST(total_revenue AS DOUBLE) AS total_revenue FROM product_agg)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
),
mom AS (SELECT table_name, column_name, count(*) AS n, stddev_samp(value) AS s, min(value) AS mn, max(value) AS mx
  FROM longv GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(value) > 0),
grid AS (SELECT m.*, g.point, m.mn + g.point * (m.mx - m.mn) / 199 AS x, m.s * pow(m.n, -0.2) AS h
  FROM mom m, range(200) g(point))
SELECT g.table_name, g.column_name, CAST(g.point AS INTEGER) AS point, g.x,
  sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN longv v ON v.table_name = g.table_name AND v.column_name = g.column_name
GROUP BY g.table_name, g.column_name, g.point, g.x, g.n, g.h
