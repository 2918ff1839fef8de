SELECT c.city, year(o.order_date) AS year, count(*) AS orders, count(DISTINCT o.customer_id) AS active_customers,
  CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS revenue
FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id GROUP BY ALL
