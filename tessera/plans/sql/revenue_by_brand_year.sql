SELECT p.brand, year(o.order_date) AS year, count(*) AS orders, CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS revenue,
  CAST(sum(o.total_amount) AS DOUBLE) / count(*) AS avg_order_amount
FROM silver_orders o JOIN silver_products p ON o.product_id = p.product_id GROUP BY ALL
